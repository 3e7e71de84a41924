-- uses: scored_examples
SELECT seq_id, pos, prediction, loss FROM scored_examples
