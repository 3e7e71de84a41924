-- uses: feed_contexts
SELECT seq_id, context, features FROM feed_contexts WHERE target IS NULL
