-- Least-squares line of mean run time over input size per engine, and where two engines' lines cross.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
m AS (
    SELECT dataset, engine, CAST(sum(elapsed_ms) AS DOUBLE) / count(*) AS ms
    FROM r WHERE elapsed_ms IS NOT NULL GROUP BY dataset, engine
),
l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
sizes AS (SELECT dataset, sum(len(regexp_split_to_array(line, '\r\n|[ \r\n]'))) / 1000.0 AS size FROM l GROUP BY dataset),
fits AS (
    SELECT engine, CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(ms, size) END AS slope,
           CASE WHEN count(DISTINCT size) > 1 THEN regr_intercept(ms, size) END AS fixed
    FROM m JOIN sizes USING (dataset) GROUP BY engine
),
p AS (
    SELECT a.engine AS engine_a, b.engine AS engine_b, a.fixed AS a_fixed_ms, a.slope AS a_per_thousand_ms,
           b.fixed AS b_fixed_ms, b.slope AS b_per_thousand_ms,
           (b.fixed - a.fixed) / nullif(a.slope - b.slope, 0) * 1000 AS crossing
    FROM fits a JOIN fits b ON a.engine < b.engine
)
SELECT * EXCLUDE (crossing), CASE WHEN crossing > 0 THEN crossing END AS break_even_tokens,
       CASE WHEN a_per_thousand_ms < b_per_thousand_ms THEN engine_a
            WHEN a_per_thousand_ms > b_per_thousand_ms THEN engine_b END AS faster_beyond
FROM p
