-- uses: parsed_token_lines
SELECT cell, count(*) AS occurrences, token
FROM (SELECT unnest(cells) AS cell, unnest(numbers) AS token FROM parsed_token_lines)
GROUP BY cell, token
