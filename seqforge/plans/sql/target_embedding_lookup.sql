-- uses: training_examples
SELECT * EXCLUDE (features) FROM training_examples
