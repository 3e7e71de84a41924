SELECT run_id, count(*) AS samples, max(used) AS peak_used_mb,
    CASE WHEN max(minutes) > 0 THEN regr_slope(used, minutes) END AS mb_per_minute
FROM (
    SELECT run_id, (heap_total - heap_free) / 1048576 AS used,
        (epoch_us(sampled_at) - min(epoch_us(sampled_at)) OVER (PARTITION BY run_id)) / 60e6
            AS minutes
    FROM resource_samples
    WHERE used IS NOT NULL
)
GROUP BY run_id
