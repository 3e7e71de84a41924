-- uses: metric_history, epoch_report
SELECT * EXCLUDE (file_id, run_no) FROM metric_history
UNION ALL
SELECT * EXCLUDE (run_id) FROM epoch_report
