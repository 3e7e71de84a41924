-- uses: distinct_tasks
SELECT run_id, epoch, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    max(duration_ms) AS max_duration_ms, min(duration_ms) AS min_duration_ms,
    avg(duration_ms) AS avg_duration_ms
FROM distinct_tasks
WHERE epoch IS NOT NULL
GROUP BY run_id, epoch
