-- Every epoch with each of its tasks, whether a listener reported it or only the event log has it.
-- uses: logged_tasks
SELECT *
FROM (SELECT run_id, epoch FROM run_epochs) LEFT JOIN (
    SELECT * EXCLUDE (finished_at) FROM task_ends
    UNION BY NAME
    SELECT * EXCLUDE (phase) FROM logged_tasks ANTI JOIN task_ends USING (run_id, task_id)
) USING (run_id, epoch)
