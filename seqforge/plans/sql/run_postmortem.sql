-- uses: logged_tasks
WITH bad AS (
    SELECT run_id, epoch, NULL::BIGINT AS step FROM run_epochs WHERE NOT isfinite(training_loss)
    UNION ALL
    SELECT run_id, epoch, first_step + place - 1
    FROM (
        SELECT *, unnest(losses) AS loss, generate_subscripts(losses, 1) AS place FROM worker_rounds
    )
    WHERE NOT isfinite(loss)
), attempts AS (
    SELECT run_id, task_id, epoch, duration_ms, failed FROM task_ends
    UNION
    SELECT run_id, task_id, epoch, duration_ms, failed
    FROM logged_tasks ANTI JOIN task_ends USING (run_id, task_id)
), judged AS (
    SELECT run_id, ended_at IS NULL AS broke_off, run_id IN (SELECT run_id FROM bad) AS diverged,
        (SELECT min(step) FROM bad WHERE bad.run_id = r.run_id) AS first_bad_step,
        (
            SELECT max(epoch) FROM run_epochs e
            WHERE e.run_id = r.run_id AND e.ended_at IS NOT NULL AND isfinite(training_loss)
                AND NOT EXISTS (FROM bad WHERE bad.run_id = e.run_id AND bad.epoch <= e.epoch)
        ) AS last_good_epoch,
        (
            SELECT (heap_total - heap_free) / heap_max FROM resource_samples s
            WHERE s.run_id = r.run_id AND heap_total - heap_free IS NOT NULL AND heap_max > 0
            ORDER BY sampled_at DESC, sample_id DESC LIMIT 1
        ) AS heap_share
    FROM training_runs r
)
SELECT j.run_id, broke_off, diverged, first_bad_step, last_good_epoch,
    count(task_id) AS lost_tasks, count(*) FILTER (failed) AS failed_tasks,
    coalesce(sum(duration_ms), 0)::BIGINT AS lost_ms, heap_share
FROM judged j LEFT JOIN attempts a
    ON a.run_id = j.run_id AND coalesce(a.epoch > last_good_epoch, a.epoch IS NOT NULL)
WHERE broke_off OR diverged
GROUP BY ALL
