-- Mean elapsed time per dataset and engine, each run once, killed runs left out.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
t AS (SELECT * FROM r WHERE elapsed_ms IS NOT NULL)
SELECT dataset, engine, count(*) AS runs, CAST(sum(elapsed_ms) AS DOUBLE) / count(*) AS mean_ms
FROM t GROUP BY dataset, engine
