-- uses: parsed_lines
SELECT * EXCLUDE (number)
FROM (
    SELECT source, file_id, line_no, (generate_subscripts(cells, 1) - 1)::INTEGER AS cell_no,
        unnest(cells) AS cell, unnest(numbers) AS number, list_count(numbers)::INTEGER AS kept_cells
    FROM parsed_lines
    WHERE reason IS NULL
)
WHERE number IS NULL
