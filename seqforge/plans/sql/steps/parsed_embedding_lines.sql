-- Every embedding line with its cells, its numbers and the reason to discard it, if any.
WITH split AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM embedding_lines
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[1] AS INTEGER) END AS token,
        fields[2] AS word,
        fields[3:] AS cells,
        [regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR c IN fields[3:]] AS trimmed
    FROM split
), numbered AS (
    SELECT *,
        [CASE
            WHEN regexp_full_match(c, '[+-]?(NaN|Infinity)') THEN TRY_CAST(c AS DOUBLE)
            WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
                THEN TRY_CAST(rtrim(c, 'dDfF') AS DOUBLE)
        END FOR c IN trimmed] AS numbers
    FROM typed
)
SELECT file_id, line_no, line, token, word, cells, numbers,
    [n FOR n IN numbers IF n IS NOT NULL] AS kept,
    CASE
        WHEN len(fields) < 3 THEN 'field_count'
        WHEN token IS NULL THEN 'bad_id'
        WHEN list_count(numbers) = 0 THEN 'no_numbers'
    END AS reason
FROM numbered
