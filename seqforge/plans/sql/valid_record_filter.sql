-- uses: parsed_lines
SELECT source, file_id,
    count(*) AS lines,
    count(*) FILTER (reason IS NULL) AS accepted_lines,
    count(reason) AS rejected_lines,
    sum(if(reason IS NULL, list_count(numbers), 0))::BIGINT AS kept_cells,
    sum(if(reason IS NULL, len(cells) - list_count(numbers), 0))::BIGINT AS dropped_cells
FROM parsed_lines
GROUP BY source, file_id
