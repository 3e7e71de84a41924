-- uses: file_vectors, embedding_dim
SELECT token, word, embedding, count(*) OVER (PARTITION BY token) AS versions
FROM file_vectors
WHERE finite AND len(embedding) = (SELECT width FROM embedding_dim WHERE is_dim)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY file_id DESC, line_no DESC) = 1
