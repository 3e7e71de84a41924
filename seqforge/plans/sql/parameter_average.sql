-- uses: averaging_participants
WITH means AS (
    SELECT run_id, round_no, place, count(*) AS workers, sum(examples)::BIGINT AS total,
        sum(weight * examples) / total AS mean_weight,
        CASE WHEN count(speed) = workers THEN sum(speed * examples) / total END AS mean_speed
    FROM (
        SELECT *, generate_subscripts(weights, 1) AS place, unnest(weights) AS weight,
            unnest(velocity) AS speed
        FROM averaging_participants
    )
    GROUP BY run_id, round_no, place
)
SELECT run_id, round_no, workers, total AS examples, list(mean_weight ORDER BY place) AS weights,
    list(mean_speed ORDER BY place) FILTER (mean_speed IS NOT NULL) AS velocity
FROM means
GROUP BY run_id, round_no, workers, total
