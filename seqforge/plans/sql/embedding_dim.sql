-- uses: file_vectors
SELECT *, row_number() OVER (ORDER BY vectors DESC, width) = 1 AS is_dim
FROM (
    SELECT len(embedding)::INTEGER AS width, count(*) AS vectors, count(DISTINCT token) AS tokens,
        count(*) FILTER (NOT finite) AS nonfinite_vectors
    FROM file_vectors
    GROUP BY width
)
