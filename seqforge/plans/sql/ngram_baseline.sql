-- uses: file_tokens, sliding_windows
WITH histories AS (
    SELECT token::BIGINT AS token, coalesce(list(token::BIGINT) OVER before, []) AS history
    FROM file_tokens
    WINDOW before AS (PARTITION BY file_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
), followers AS (
    SELECT history[len(history) - k + 1:] AS pattern, token, count(*) AS seen
    FROM (SELECT *, unnest(range(len(history) + 1)) AS k FROM histories)
    GROUP BY ALL
), commonest AS (
    SELECT *, (sum(seen) OVER (PARTITION BY pattern))::BIGINT AS support
    FROM followers
    QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY seen DESC, token) = 1
), predicted AS (
    SELECT seq_id, pos, target, token, k::INTEGER AS matched, support, seen / support AS probability
    FROM (SELECT *, unnest(range(5)) AS k FROM sliding_windows)
    JOIN commonest ON pattern = context[5 - k:]
    QUALIFY row_number() OVER (PARTITION BY seq_id, pos ORDER BY k DESC) = 1
)
SELECT *, avg((token = target)::INTEGER) OVER () AS accuracy FROM predicted
