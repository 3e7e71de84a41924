-- uses: feed_tokens, known_tokens, vector_width
SELECT seq_id, pos, token, k.embedding IS NOT NULL AS known,
    coalesce(k.embedding, (SELECT zeros FROM vector_width)) AS embedding
FROM feed_tokens LEFT JOIN known_tokens k USING (token)
