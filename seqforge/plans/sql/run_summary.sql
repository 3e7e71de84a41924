-- uses: log_events, cache_storage_summary
WITH executors AS (
    SELECT run_id, e ->> 'Executor ID' AS executor
    FROM log_events
    WHERE kind IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved')
        AND executor <> 'driver'
    GROUP BY run_id, executor
    HAVING arg_max(kind, line_no) = 'SparkListenerExecutorAdded'
), figures AS (
    SELECT run_id, [
        (epoch_us(ended_at) // 1000 - epoch_us(started_at) // 1000)::VARCHAR,
        (SELECT 1 + count(*) FROM executors x WHERE x.run_id = r.run_id)::VARCHAR,
        (SELECT string_agg(entry, '; ' ORDER BY rdd_id)
            FROM cache_storage_summary c WHERE c.run_id = r.run_id),
        regexp_replace(learning_rate::VARCHAR::DECIMAL(38, 28)::VARCHAR, '\.?0*$', ''),
        batch_size::VARCHAR
    ] AS texts
    FROM training_runs r
)
SELECT run_id,
    unnest(['Total Training Time (ms)', 'Total Executors', 'RDD Storage Information',
        'Learning Rate', 'Batch Size']) AS "Metric",
    coalesce(unnest(texts), '') AS "Value"
FROM figures
