-- uses: training_examples
SELECT seq_id, pos,
    [features[s * len(label) + 1:(s + 1) * len(label)] FOR s IN range(4)] AS context_vectors
FROM training_examples
