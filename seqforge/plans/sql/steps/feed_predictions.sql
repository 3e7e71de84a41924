-- The newest snapshot's prediction for every context.
-- uses: feed_contexts, network_units
WITH newest AS (
    SELECT * FROM network_units WHERE epoch = (SELECT max(epoch) FROM model_weights)
), hidden_layer AS (
    SELECT seq_id, pos,
        list(greatest(list_dot_product(features, weights) + bias, 0) ORDER BY col_no) AS hidden
    FROM feed_contexts JOIN newest ON layer = 1
    GROUP BY seq_id, pos
), output_layer AS (
    SELECT seq_id, pos, list(list_dot_product(hidden, weights) + bias ORDER BY col_no) AS prediction
    FROM hidden_layer JOIN newest ON layer = 2
    GROUP BY seq_id, pos
)
SELECT * EXCLUDE (features, context_vectors)
FROM feed_contexts JOIN output_layer USING (seq_id, pos)
