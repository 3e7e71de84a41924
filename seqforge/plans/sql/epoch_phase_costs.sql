-- uses: logged_tasks
SELECT *, task_ms / nullif(sum(task_ms) OVER (PARTITION BY run_id, epoch), 0) AS time_share
FROM (
    SELECT run_id, epoch, phase, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
        coalesce(sum(duration_ms), 0)::BIGINT AS task_ms,
        sum(shuffle_read_bytes)::BIGINT AS shuffle_read_bytes,
        sum(shuffle_write_bytes)::BIGINT AS shuffle_write_bytes
    FROM logged_tasks
    WHERE epoch IS NOT NULL
    GROUP BY run_id, epoch, phase
)
