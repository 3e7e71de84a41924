-- uses: feed_tokens, sliding_windows
WITH earlier AS (
    SELECT seq_id, pos, list(token) OVER s AS tokens
    FROM feed_tokens
    WHERE emitted_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'
    WINDOW s AS (PARTITION BY seq_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(tokens) = 5
)
SELECT seq_id, pos, context, target,
    CASE
        WHEN tokens IS NULL THEN 'inserted'
        WHEN tokens = list_append(context, target) THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM sliding_windows LEFT JOIN earlier USING (seq_id, pos)
