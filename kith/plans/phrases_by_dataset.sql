-- Ten pairs of neighbouring words per dataset by log-likelihood ratio, among those above chance.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
t AS (SELECT dataset, regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS w FROM l),
i AS (SELECT dataset, w, unnest(range(1, len(w))) AS i FROM t),
c AS (SELECT dataset, w[i] AS first, w[i + 1] AS second, count(*) AS n FROM i GROUP BY ALL),
s AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY dataset, first) AS DOUBLE) AS a,
        CAST(sum(n) OVER (PARTITION BY dataset, second) AS DOUBLE) AS b,
        CAST(sum(n) OVER (PARTITION BY dataset) AS DOUBLE) AS t
    FROM c
),
p AS (
    SELECT *, n * ln(n / (a * b / t))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END AS half
    FROM s WHERE n > 1 AND n * t > a * b
),
r AS (SELECT *, round(2 * half, 6) AS score FROM p)
SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY score DESC, first, second) AS INTEGER) AS rank, first, second, n, score
FROM r QUALIFY rank <= 10
