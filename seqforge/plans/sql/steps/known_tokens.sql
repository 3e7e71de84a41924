-- uses: vector_width
SELECT token, word, embedding
FROM token_vectors
WHERE len(embedding) = (SELECT d FROM vector_width)
    AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
