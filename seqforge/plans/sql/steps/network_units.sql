-- One row per snapshot, layer and unit, with the unit's input weights and bias.
-- uses: vector_width
WITH units AS (
    SELECT *, unnest(range(d)) AS col_no
    FROM (
        SELECT epoch, unnest([1, 2]) AS layer, (SELECT d FROM vector_width) AS d
        FROM (SELECT DISTINCT epoch FROM model_weights)
    )
), cells AS (
    SELECT *, 'W' || layer AS param, unnest(range(if(layer = 1, 4 * d, d))) AS row_no FROM units
), columns AS (
    SELECT epoch, layer, col_no, list(coalesce(weight, 0) ORDER BY row_no) AS weights
    FROM cells LEFT JOIN model_weights USING (epoch, param, row_no, col_no)
    GROUP BY epoch, layer, col_no
)
SELECT c.*, coalesce(b.weight, 0) AS bias
FROM columns c LEFT JOIN model_weights b
    ON b.epoch = c.epoch AND b.param = 'b' || c.layer AND b.row_no = 0 AND b.col_no = c.col_no
