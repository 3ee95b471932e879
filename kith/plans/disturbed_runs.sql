-- Runs that share time with others on their host: how many, and for how long at least one other ran.
WITH r AS (
    SELECT DISTINCT run_id, host, elapsed_ms, epoch_us(started_at) AS s, epoch_us(started_at) + elapsed_ms * 1000 AS e
    FROM run_log WHERE elapsed_ms > 0
),
others AS (
    SELECT a.run_id, count(*) AS n FROM r a JOIN r b ON a.host = b.host AND a.run_id <> b.run_id AND a.s < b.e AND b.s < a.e
    GROUP BY a.run_id
),
points AS (SELECT host, s AS t FROM r UNION SELECT host, e FROM r),
spans AS (SELECT host, t, lead(t) OVER (PARTITION BY host ORDER BY t) AS u FROM points),
busy AS (
    SELECT spans.host, t, u FROM spans JOIN r ON spans.host = r.host AND s <= t AND e >= u
    GROUP BY ALL HAVING count(*) > 1
)
SELECT r.run_id, r.host, r.elapsed_ms, any_value(n) AS other_runs, CAST(sum(u - t) AS DOUBLE) / 1000 AS shared_ms
FROM r JOIN others USING (run_id) JOIN busy ON busy.host = r.host AND s <= t AND e >= u
GROUP BY ALL
