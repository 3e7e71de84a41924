-- uses: stream_epoch_task_metrics
SELECT run_id, epoch,
    coalesce(tasks, 0) AS tasks,
    coalesce(failed_tasks, 0) AS failed_tasks,
    coalesce(shuffle_read_bytes, 0) AS shuffle_read_bytes,
    coalesce(shuffle_write_bytes, 0) AS shuffle_write_bytes,
    coalesce(max_duration_ms, 0) AS max_duration_ms,
    coalesce(min_duration_ms, 0) AS min_duration_ms,
    coalesce(avg_duration_ms, 0) AS avg_duration_ms
FROM run_epochs LEFT JOIN stream_epoch_task_metrics USING (run_id, epoch)
