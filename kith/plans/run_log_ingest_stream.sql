-- The run log with each run once.
SELECT DISTINCT ON (run_id) * FROM run_log
