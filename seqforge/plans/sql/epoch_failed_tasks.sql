-- uses: epoch_attempts
SELECT run_id, epoch, count(task_id) AS tasks, count(*) FILTER (failed) AS failed_tasks
FROM epoch_attempts
GROUP BY run_id, epoch
