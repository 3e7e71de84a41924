-- uses: parsed_token_lines
SELECT file_id, line_no, (generate_subscripts(kept, 1) - 1)::INTEGER AS id_no,
    word, unnest(kept) AS token, frequency
FROM parsed_token_lines
WHERE reason IS NULL
