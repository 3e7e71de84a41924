-- uses: file_tokens, embedding_dedup
WITH flagged AS (
    SELECT file_id, pos, token, d.versions IS NOT NULL AS known,
        bool_and(d.versions IS NOT NULL) OVER (
            PARTITION BY file_id ORDER BY pos ROWS 4 PRECEDING
        ) AS clean
    FROM file_tokens LEFT JOIN embedding_dedup d USING (token)
)
SELECT file_id,
    count(token) AS tokens,
    count(*) FILTER (NOT known) AS unknown_tokens,
    count(DISTINCT token) FILTER (NOT known) AS distinct_unknown,
    count(*) FILTER (pos >= 4) AS examples,
    count(*) FILTER (pos >= 4 AND NOT known) AS unknown_targets,
    count(*) FILTER (pos >= 4 AND clean) AS clean_examples,
    1 - unknown_tokens / nullif(tokens, 0) AS coverage
FROM (SELECT DISTINCT file_id FROM token_lines) LEFT JOIN flagged USING (file_id)
GROUP BY file_id
