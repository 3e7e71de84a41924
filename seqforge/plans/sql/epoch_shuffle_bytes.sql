-- uses: epoch_attempts
SELECT run_id, epoch,
    coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes
FROM epoch_attempts
GROUP BY run_id, epoch
