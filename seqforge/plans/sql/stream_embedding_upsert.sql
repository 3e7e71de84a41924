-- uses: file_vectors, vector_width
SELECT *
FROM (
    SELECT token, word, embedding, NULL::BIGINT AS file_id, NULL::BIGINT AS line_no
    FROM token_vectors
    UNION ALL
    SELECT token, word, embedding, file_id, line_no
    FROM file_vectors
    WHERE finite AND len(embedding) = (SELECT d FROM vector_width)
)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
