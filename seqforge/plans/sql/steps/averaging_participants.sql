WITH eligible AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, round_no, len(weights)) AS same_length
    FROM (SELECT DISTINCT * FROM worker_rounds)
    WHERE examples > 0 AND len(weights) > 0
        AND len([x FOR x IN weights IF isfinite(x)]) = len(weights)
)
SELECT run_id, round_no, worker_id, examples, weights,
    CASE WHEN len(velocity) = len(weights)
        AND len([x FOR x IN velocity IF isfinite(x)]) = len(weights) THEN velocity END AS velocity
FROM eligible
QUALIFY rank() OVER (PARTITION BY run_id, round_no ORDER BY same_length DESC, len(weights) DESC) = 1
