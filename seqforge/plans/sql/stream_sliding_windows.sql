-- uses: feed_tokens
SELECT seq_id, pos, tokens[:4] AS context, tokens[5] AS target, completed_at
FROM (
    SELECT seq_id, pos, list(token) OVER s AS tokens, max(emitted_at) OVER s AS completed_at
    FROM feed_tokens
    WINDOW s AS (PARTITION BY seq_id ORDER BY pos RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
WHERE len(tokens) = 5
