SELECT e.run_id, epoch,
    count(sample_id) OVER one_epoch AS samples,
    (heap_total - heap_free) // 1048576 AS used_mb,
    heap_total // 1048576 AS total_mb,
    heap_max // 1048576 AS max_mb,
    process_cpu * 100 AS process_cpu_pct,
    system_cpu * 100 AS system_cpu_pct,
    max(used_mb) OVER one_epoch AS peak_used_mb
FROM run_epochs e LEFT JOIN resource_samples s
    ON e.run_id = s.run_id AND sampled_at BETWEEN started_at AND coalesce(ended_at, 'infinity')
WINDOW one_epoch AS (PARTITION BY e.run_id, epoch)
QUALIFY row_number() OVER (one_epoch ORDER BY sampled_at DESC, sample_id DESC) = 1
