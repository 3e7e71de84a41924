WITH trained AS (
    SELECT run_id, epoch, count(DISTINCT worker_id) AS workers, sum(examples) AS seen
    FROM (SELECT DISTINCT run_id, round_no, worker_id, epoch, examples FROM worker_rounds)
    WHERE examples > 0
    GROUP BY run_id, epoch
), timed AS (
    SELECT run_id, epoch, epoch_ms(fit_ended_at) - epoch_ms(started_at) AS ms FROM run_epochs
), rates AS (
    SELECT token_path, batch_size, window_size, workers, count(DISTINCT run_id) AS runs,
        count(*) AS epochs, sum(seen)::BIGINT AS examples, sum(ms)::BIGINT AS fit_ms,
        1000 * sum(seen) / sum(ms) AS examples_per_second
    FROM trained JOIN timed USING (run_id, epoch) JOIN training_runs USING (run_id)
    WHERE ms > 0
    GROUP BY ALL
)
SELECT *, examples_per_second / first(examples_per_second) OVER job AS speedup,
    speedup * first(workers) OVER job / workers AS efficiency
FROM rates
WINDOW job AS (PARTITION BY token_path, batch_size, window_size ORDER BY workers)
