-- uses: stream_sliding_windows, scored_examples
SELECT to_timestamp(epoch_us(completed_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS examples, count(*) FILTER (NOT target_known) AS unknown_targets, avg(loss) AS mse
FROM stream_sliding_windows JOIN scored_examples USING (seq_id, pos)
GROUP BY hour_start
