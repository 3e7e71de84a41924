-- uses: scored_examples
SELECT margin, count(max_error) AS examples, count(*) FILTER (max_error <= allowed) AS correct,
    correct / nullif(examples, 0) AS accuracy
FROM (VALUES ('strict', 1e-5), ('near', 0.5), ('loose', 1)) AS margins(margin, allowed)
    LEFT JOIN scored_examples ON true
GROUP BY margin
