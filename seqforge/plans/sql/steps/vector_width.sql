SELECT len(embedding) AS d, list_resize([]::DOUBLE[], d, 0) AS zeros
FROM token_vectors
WHERE len(embedding) > 0
GROUP BY len(embedding)
ORDER BY count(*) DESC, d
LIMIT 1
