-- uses: token_explode
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, id_no) - 1 AS pos,
    word, token, frequency
FROM token_explode
