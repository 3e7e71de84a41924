-- uses: scored_examples
SELECT target, word, target_known, count(*) AS examples, avg(loss) AS mse,
    sum(loss) / nullif(sum(sum(loss)) OVER (), 0) AS loss_share
FROM scored_examples LEFT JOIN token_vectors ON target = token
GROUP BY target, word, target_known
