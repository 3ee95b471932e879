-- Share of each engine's variance of relative run times that host, repetition and hour explain.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
m AS (SELECT *, avg(elapsed_ms) OVER (PARTITION BY dataset, engine) AS mean_ms FROM r WHERE elapsed_ms IS NOT NULL),
t AS (SELECT *, elapsed_ms / mean_ms AS x FROM m WHERE mean_ms <> 0),
f AS (
    SELECT engine, x, 'host' AS factor, host AS value FROM t
    UNION ALL SELECT engine, x, 'iteration', CAST(iteration AS VARCHAR) FROM t
    UNION ALL SELECT engine, x, 'hour', CAST(hour(started_at) AS VARCHAR) FROM t
),
d AS (
    SELECT engine, factor, value, x - avg(x) OVER (PARTITION BY engine, factor) AS from_all,
        x - avg(x) OVER (PARTITION BY engine, factor, value) AS from_group
    FROM f
),
s AS (
    SELECT engine, factor, count(*) AS runs, count(DISTINCT value) AS groups, sum(from_all ^ 2) AS total, sum(from_group ^ 2) AS within
    FROM d GROUP BY engine, factor
)
SELECT engine, factor, runs, groups,
    CASE WHEN runs > groups AND total > 0 THEN round(1 - (within / (runs - groups)) / (total / (runs - 1)), 6) END AS explained
FROM s
