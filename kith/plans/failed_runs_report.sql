-- Per dataset and engine: runs, failed, unknown status and killed.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log)
SELECT dataset, engine, count(*) AS runs,
       count(*) FILTER (WHERE exit_code <> 0) AS failed,
       count(*) FILTER (WHERE exit_code IS NULL) AS unknown_status,
       count(*) FILTER (WHERE elapsed_ms IS NULL) AS killed
FROM r GROUP BY dataset, engine
