-- uses: epoch_attempts
SELECT run_id, epoch,
    coalesce(max(duration_ms), 0) AS max_duration_ms,
    coalesce(min(duration_ms), 0) AS min_duration_ms,
    coalesce(avg(duration_ms), 0) AS avg_duration_ms
FROM epoch_attempts
GROUP BY run_id, epoch
