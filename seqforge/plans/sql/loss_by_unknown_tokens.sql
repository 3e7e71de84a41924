-- uses: scored_examples
SELECT unknown_context, target_known, count(*) AS examples,
    count(*) / sum(count(*)) OVER () AS share, avg(loss) AS mse
FROM scored_examples
GROUP BY unknown_context, target_known
