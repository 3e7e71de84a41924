-- uses: epoch_task_metrics, epoch_resource_usage
SELECT run_id, epoch AS "Epoch", epoch_us(fit_ended_at) // 1000 AS "Timestamp",
    training_loss AS TrainingLoss, learning_rate AS LearningRate,
    used_mb AS UsedMemoryMB, total_mb AS TotalMemoryMB, max_mb AS MaxMemoryMB,
    shuffle_read_bytes AS TotalShuffleReadBytes, shuffle_write_bytes AS TotalShuffleWriteBytes,
    max_duration_ms AS MaxTaskDuration, min_duration_ms AS MinTaskDuration,
    avg_duration_ms AS AvgTaskDuration, failed_tasks::INTEGER AS FailedTaskCount,
    process_cpu_pct AS ProcessCpuLoad, system_cpu_pct AS SystemCpuLoad,
    training_accuracy AS TrainingAccuracy, validation_accuracy AS ValidationAccuracy
FROM run_epochs
    JOIN epoch_task_metrics USING (run_id, epoch)
    JOIN epoch_resource_usage USING (run_id, epoch)
    LEFT JOIN training_runs USING (run_id)
