-- uses: file_tokens, file_vectors, embedding_dedup
SELECT token, count(*) AS occurrences, count(DISTINCT file_id) AS files,
    first(word ORDER BY uses DESC, word) AS word,
    if(token IN (SELECT token FROM file_vectors), 'unusable', 'absent') AS cause,
    count(*) / (SELECT count(*) FROM file_tokens) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY token, word) AS uses FROM file_tokens)
WHERE token NOT IN (SELECT token FROM embedding_dedup)
GROUP BY token
