SELECT run_id, step, count(*) AS reports, count(*) FILTER (NOT isfinite(loss)) AS nonfinite,
    avg(loss) FILTER (isfinite(loss)) AS mean_loss,
    min(loss) FILTER (isfinite(loss)) AS min_loss,
    max(loss) FILTER (isfinite(loss)) AS max_loss
FROM (
    SELECT run_id, first_step + generate_subscripts(losses, 1) - 1 AS step, unnest(losses) AS loss
    FROM (SELECT DISTINCT * FROM worker_rounds)
)
WHERE loss IS NOT NULL AND step % 10 = 0
GROUP BY run_id, step
