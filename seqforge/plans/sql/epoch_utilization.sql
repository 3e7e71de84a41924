-- uses: distinct_tasks
WITH edges AS (
    SELECT run_id, epoch, epoch_us(finished_at) // 1000 - unnest([duration_ms, 0]) AS moment,
        unnest([1, -1]) AS change
    FROM distinct_tasks
    WHERE epoch IS NOT NULL AND duration_ms > 0
), stretches AS (
    SELECT run_id, epoch, sum(sum(change)) OVER e AS running, lead(moment) OVER e - moment AS length
    FROM edges
    GROUP BY run_id, epoch, moment
    WINDOW e AS (PARTITION BY run_id, epoch ORDER BY moment)
)
SELECT run_id, epoch, sum(length) FILTER (running > 0)::BIGINT AS busy_ms,
    (sum(length) - busy_ms)::BIGINT AS idle_ms, max(running)::BIGINT AS peak_tasks,
    sum(length * running) / busy_ms AS mean_tasks
FROM stretches
GROUP BY run_id, epoch
