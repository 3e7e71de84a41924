-- uses: parsed_embedding_lines
SELECT file_id, line_no, token, word, kept AS embedding,
    list_bool_and([isfinite(x) FOR x IN kept]) AS finite
FROM parsed_embedding_lines
WHERE reason IS NULL
