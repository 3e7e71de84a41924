WITH high AS (
    SELECT run_id, sampled_at, (heap_total - heap_free) / heap_max AS share,
        epoch_us(sampled_at) - lag(epoch_us(sampled_at))
            OVER (PARTITION BY run_id ORDER BY sampled_at) > 60000000 AS opens
    FROM resource_samples
    WHERE heap_max > 0 AND 5 * (heap_total - heap_free) >= 4 * heap_max
)
SELECT run_id, min(sampled_at) AS first_at, max(sampled_at) AS last_at, count(*) AS samples,
    max(share) AS peak_share
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY sampled_at) AS episode
    FROM high
)
GROUP BY run_id, episode
