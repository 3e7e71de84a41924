-- uses: token_explode
SELECT row_number() OVER s - 1 AS pos,
    [token, lead(token, 1) OVER s, lead(token, 2) OVER s, lead(token, 3) OVER s] AS context,
    lead(token, 4) OVER s AS target
FROM token_explode
WINDOW s AS (ORDER BY file_id, line_no, id_no)
QUALIFY target IS NOT NULL
