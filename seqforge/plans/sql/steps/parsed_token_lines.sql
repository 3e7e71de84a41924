-- Every token line with its cells, its valid ids and the reason to discard it, if any.
WITH split AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM token_lines
), typed AS (
    SELECT *,
        fields[1] AS word,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[3] AS INTEGER) END AS frequency,
        string_split(rtrim(regexp_replace(fields[2], '[\[\]]', '', 'g'), ' '), ' ') AS cells
    FROM split
), numbered AS (
    SELECT *,
        [CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END
            FOR c IN cells] AS numbers
    FROM typed
)
SELECT file_id, line_no, line, word, frequency, cells, numbers,
    [n FOR n IN numbers IF n IS NOT NULL] AS kept,
    CASE
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN frequency IS NULL THEN 'bad_frequency'
        WHEN list_count(numbers) = 0 THEN 'no_ids'
    END AS reason
FROM numbered
