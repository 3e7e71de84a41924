-- The log lines that are complete JSON objects.
SELECT *, e ->> 'Event' AS kind
FROM (SELECT run_id, line_no, TRY_CAST(line AS JSON) AS e FROM event_log_lines)
WHERE json_type(e) = 'OBJECT'
