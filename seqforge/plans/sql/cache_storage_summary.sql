-- uses: log_events
WITH blocks AS (
    SELECT run_id, e -> 'Block Updated Info' ->> 'Block ID' AS block_id,
        coalesce((e -> 'Block Updated Info' ->> 'Memory Size')::BIGINT, 0) AS in_memory,
        coalesce((e -> 'Block Updated Info' ->> 'Disk Size')::BIGINT, 0) AS on_disk
    FROM log_events
    WHERE kind = 'SparkListenerBlockUpdated' AND regexp_full_match(block_id, 'rdd_[0-9]+_[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY run_id, block_id ORDER BY line_no DESC) = 1
), held AS (
    SELECT run_id, split_part(block_id, '_', 2)::BIGINT AS rdd_id, count(*) AS cached_partitions,
        sum(in_memory)::BIGINT AS memory_bytes, sum(on_disk)::BIGINT AS disk_bytes
    FROM blocks
    WHERE in_memory + on_disk > 0
    GROUP BY run_id, rdd_id
), mentions AS (
    SELECT run_id, line_no, generate_subscripts(infos, 1) AS place, unnest(infos) AS info
    FROM (
        SELECT *, e -> '$."Stage Infos"[*]."RDD Info"[*]' AS infos
        FROM log_events WHERE kind = 'SparkListenerJobStart'
    )
), described AS (
    SELECT run_id, (info ->> 'RDD ID')::BIGINT AS rdd_id, info ->> 'Name' AS name,
        (info ->> 'Number of Partitions')::BIGINT AS total_partitions,
        CASE WHEN json_type(info -> 'Storage Level') = 'OBJECT' THEN 'StorageLevel(' || concat_ws(
            ', ',
            if((info -> 'Storage Level' ->> 'Use Disk')::BOOLEAN, 'disk', NULL),
            if((info -> 'Storage Level' ->> 'Use Memory')::BOOLEAN, 'memory', NULL),
            if((info -> 'Storage Level' ->> 'Deserialized')::BOOLEAN, 'deserialized', NULL),
            coalesce(info -> 'Storage Level' ->> 'Replication', 'null') || ' replicas)'
        ) END AS storage_level
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY run_id, rdd_id ORDER BY line_no, place) = 1
)
SELECT run_id, rdd_id, name, storage_level, cached_partitions, total_partitions,
    memory_bytes, disk_bytes,
    'RDD Name: ' || coalesce(name, 'null') || ', ID: ' || rdd_id
        || ', StorageLevel: ' || coalesce(storage_level, 'null')
        || ', CachedPartitions: ' || cached_partitions
        || ', TotalPartitions: ' || coalesce(total_partitions::VARCHAR, 'null')
        || ', MemorySize: ' || memory_bytes || ', DiskSize: ' || disk_bytes AS entry
FROM held LEFT JOIN described USING (run_id, rdd_id)
