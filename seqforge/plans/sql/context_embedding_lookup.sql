-- uses: feed_contexts
SELECT seq_id, pos, context, context_vectors FROM feed_contexts WHERE target IS NOT NULL
