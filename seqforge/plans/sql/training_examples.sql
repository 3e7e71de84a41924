-- uses: feed_contexts
SELECT seq_id, pos, target, target_known, features, label
FROM feed_contexts
WHERE target IS NOT NULL
