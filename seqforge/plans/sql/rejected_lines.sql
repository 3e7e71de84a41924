-- uses: parsed_lines
SELECT source, file_id, line_no, line, reason FROM parsed_lines WHERE reason IS NOT NULL
