-- uses: embedding_lookup
WITH numbered AS (
    SELECT seq_id, known, row_number() OVER (PARTITION BY seq_id ORDER BY pos) AS n
    FROM embedding_lookup
), targets AS (
    SELECT *, n - max(if(known, 0, n)) OVER (PARTITION BY seq_id ORDER BY n) AS known_in_a_row
    FROM numbered
)
SELECT window_size, count(n) AS examples, count(DISTINCT seq_id) AS sequences,
    count(*) FILTER (NOT known) AS unknown_targets,
    count(*) FILTER (known_in_a_row > window_size) AS clean_examples
FROM unnest([2, 4, 8, 16, 32, 64]) AS sizes(window_size) LEFT JOIN targets ON n > window_size
GROUP BY window_size
