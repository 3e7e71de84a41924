SELECT * REPLACE (CASE WHEN epoch = max(epoch) OVER () THEN velocity END AS velocity)
FROM model_weights
