-- uses: parsed_embedding_lines
SELECT file_id, line_no, len(cells)::INTEGER AS cells, kept AS embedding
FROM parsed_embedding_lines
