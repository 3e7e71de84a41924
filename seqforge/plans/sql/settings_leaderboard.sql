WITH finals AS (
    SELECT run_id, first(training_loss ORDER BY epoch DESC) AS loss FROM run_epochs GROUP BY run_id
), settings AS (
    SELECT token_path, learning_rate, momentum, batch_size, window_size,
        count(*) AS runs, count(loss) AS good_runs, median(loss) AS median_loss,
        first(f.run_id ORDER BY loss NULLS LAST, f.run_id) AS best_run_id
    FROM training_runs r LEFT JOIN finals f
        ON r.run_id = f.run_id AND ended_at IS NOT NULL AND isfinite(loss)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN good_runs > 0
        THEN rank() OVER (PARTITION BY token_path ORDER BY median_loss NULLS LAST)::INTEGER
    END AS rank
FROM settings
