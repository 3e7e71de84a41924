-- uses: scored_examples
SELECT seq_id, count(*) AS examples, avg(loss) AS mse, max(loss) AS max_loss,
    sum(sum(loss)) OVER () / sum(count(*)) OVER () AS overall_mse
FROM scored_examples
GROUP BY seq_id
