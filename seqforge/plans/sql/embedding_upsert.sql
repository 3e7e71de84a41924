-- uses: embedding_dedup
SELECT coalesce(s.token, e.token) AS token,
    if(e.token IS NULL, s.word, e.word) AS word,
    if(e.token IS NULL, s.embedding, e.embedding) AS embedding,
    CASE
        WHEN s.token IS NULL THEN 'inserted'
        WHEN e.token IS NULL THEN 'kept'
        WHEN s.word = e.word AND s.embedding = e.embedding THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM token_vectors s FULL JOIN embedding_dedup e ON s.token = e.token
