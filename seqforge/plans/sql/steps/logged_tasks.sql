-- uses: log_events
WITH tasks AS (
    SELECT run_id, (e -> 'Task Info' ->> 'Task ID')::BIGINT AS task_id,
        (e ->> 'Stage ID')::BIGINT AS stage_id, e -> 'Task Info' AS info,
        e -> 'Task Metrics' -> 'Shuffle Read Metrics' AS shuffle_read,
        e -> 'Task Metrics' -> 'Shuffle Write Metrics' AS shuffle_write
    FROM log_events
    WHERE kind = 'SparkListenerTaskEnd' AND task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY line_no) = 1
), stages AS (
    SELECT run_id, stage_id,
        regexp_extract(job_group, '^epoch-([0-9]{1,9}):(fit|evaluate)$', ['epoch', 'phase']) AS tag
    FROM (
        SELECT run_id, line_no, unnest((e -> 'Stage IDs')::BIGINT[]) AS stage_id,
            e ->> '$.Properties."spark.jobGroup.id"' AS job_group
        FROM log_events
        WHERE kind = 'SparkListenerJobStart'
    )
    QUALIFY row_number() OVER (PARTITION BY run_id, stage_id ORDER BY line_no) = 1
)
SELECT run_id, task_id, stage_id, info ->> 'Executor ID' AS executor,
    nullif(tag.epoch, '')::INTEGER AS epoch, nullif(tag.phase, '') AS phase,
    (info ->> 'Finish Time')::BIGINT - (info ->> 'Launch Time')::BIGINT AS duration_ms,
    coalesce((shuffle_read ->> 'Remote Bytes Read')::BIGINT, 0)
        + coalesce((shuffle_read ->> 'Local Bytes Read')::BIGINT, 0) AS shuffle_read_bytes,
    coalesce((shuffle_write ->> 'Shuffle Bytes Written')::BIGINT, 0) AS shuffle_write_bytes,
    coalesce((info ->> 'Failed')::BOOLEAN, false) AS failed
FROM tasks LEFT JOIN stages USING (run_id, stage_id)
