-- uses: metric_history
WITH history AS (
    SELECT file_id, run_no, "Epoch" AS e, "Timestamp" AS t, TrainingLoss AS loss,
        min(loss) FILTER (isfinite(loss)) OVER (PARTITION BY file_id, run_no) AS best_loss
    FROM metric_history
)
SELECT file_id, run_no, count(*) AS epochs, min(e) FILTER (loss = best_loss) AS best_epoch,
    best_loss,
    min(e) FILTER (isfinite(loss) AND loss - best_loss <= 0.05 * abs(best_loss)) AS settled_epoch,
    bool_or(NOT isfinite(loss)) OR arg_max(loss, e) > arg_min(loss, e) AS diverged,
    (arg_max(t, e) - arg_min(t, e)) / nullif(max(e) - min(e), 0) AS mean_epoch_ms
FROM history
GROUP BY file_id, run_no, best_loss
