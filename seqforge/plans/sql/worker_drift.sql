-- uses: averaging_participants, parameter_average
SELECT *, distance - 3 * median_distance > 1e-9 AS is_outlier
FROM (
    SELECT run_id, round_no, worker_id, list_distance(p.weights, a.weights) AS distance,
        median(distance) OVER (PARTITION BY run_id, round_no) AS median_distance
    FROM averaging_participants p JOIN parameter_average a USING (run_id, round_no)
    WHERE workers >= 2
)
