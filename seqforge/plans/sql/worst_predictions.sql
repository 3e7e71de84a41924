-- uses: scored_examples
SELECT row_number() OVER (ORDER BY round(loss, 9) DESC, seq_id, pos)::INTEGER AS rank,
    seq_id, pos, context, target, loss
FROM scored_examples
QUALIFY rank <= 100
