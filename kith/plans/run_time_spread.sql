-- Spread of elapsed times per dataset and engine.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
t AS (SELECT * FROM r WHERE elapsed_ms IS NOT NULL),
s AS (
    SELECT dataset, engine, count(*) AS runs, min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms,
           CAST(sum(elapsed_ms) AS DOUBLE) / count(*) AS mean_ms, stddev_samp(elapsed_ms) AS stddev_ms
    FROM t GROUP BY dataset, engine
)
SELECT *, CASE WHEN mean_ms = 0 THEN NULL ELSE stddev_ms / mean_ms END AS cv FROM s
