-- uses: parsed_token_lines, parsed_embedding_lines
SELECT 'tokens' AS source, file_id, line_no, line, reason, cells, numbers FROM parsed_token_lines
UNION ALL
SELECT 'embeddings', file_id, line_no, line, reason, cells, numbers FROM parsed_embedding_lines
