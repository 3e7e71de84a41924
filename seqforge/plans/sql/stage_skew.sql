-- uses: distinct_tasks
SELECT run_id, stage_id, count(*) AS tasks, median_ms, max(duration_ms) AS max_ms,
    count(*) FILTER (duration_ms > 3 * median_ms) AS stragglers,
    max(bytes) / nullif(avg(bytes), 0) AS shuffle_skew
FROM (
    SELECT *, median(duration_ms) OVER (PARTITION BY run_id, stage_id) AS median_ms,
        coalesce(shuffle_read_bytes, 0) + coalesce(shuffle_write_bytes, 0) AS bytes
    FROM distinct_tasks
    WHERE NOT failed
)
GROUP BY run_id, stage_id, median_ms
