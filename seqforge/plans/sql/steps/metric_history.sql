-- The last valid line of each file, run and epoch in the archived metric files.
WITH numbered AS (
    SELECT *, string_split(line, ',') AS f,
        count(*) FILTER (starts_with(line, 'Epoch,'))
            OVER (PARTITION BY file_id ORDER BY line_no)::INTEGER AS run_no
    FROM stats_lines
), checked AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN f] AS i,
        [CASE WHEN regexp_full_match(
                x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
            THEN TRY_CAST(x AS DOUBLE) END FOR x IN f] AS d
    FROM numbered
    WHERE len(f) = 17
), typed AS (
    SELECT file_id, run_no, line_no, TRY_CAST(i[1] AS INTEGER) AS "Epoch", i[2] AS "Timestamp",
        d[3] AS TrainingLoss, d[4] AS LearningRate,
        i[5] AS UsedMemoryMB, i[6] AS TotalMemoryMB, i[7] AS MaxMemoryMB,
        i[8] AS TotalShuffleReadBytes, i[9] AS TotalShuffleWriteBytes,
        i[10] AS MaxTaskDuration, i[11] AS MinTaskDuration, d[12] AS AvgTaskDuration,
        TRY_CAST(i[13] AS INTEGER) AS FailedTaskCount,
        d[14] AS ProcessCpuLoad, d[15] AS SystemCpuLoad,
        d[16] AS TrainingAccuracy, d[17] AS ValidationAccuracy
    FROM checked
)
SELECT * EXCLUDE (line_no)
FROM typed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, run_no, "Epoch" ORDER BY line_no DESC) = 1
