-- uses: feed_tokens
SELECT seq_id, pos,
    [token, lead(token, 1) OVER s, lead(token, 2) OVER s, lead(token, 3) OVER s] AS context,
    lead(token, 4) OVER s AS target
FROM feed_tokens
WINDOW s AS (PARTITION BY seq_id ORDER BY pos)
QUALIFY target IS NOT NULL
