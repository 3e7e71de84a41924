-- uses: distinct_tasks
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, executor ORDER BY finished_at, task_id) AS n
    FROM distinct_tasks
), streaks AS (
    SELECT *, n - max(if(failed, 0, n)) OVER (PARTITION BY run_id, executor ORDER BY n) AS streak
    FROM numbered
)
SELECT run_id, executor, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    failed_tasks / tasks AS failure_rate, sum(if(failed, duration_ms, 0))::BIGINT AS lost_ms,
    max(streak) AS longest_streak
FROM streaks
GROUP BY run_id, executor
