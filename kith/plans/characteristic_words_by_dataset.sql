-- Ten words per dataset with the highest count times log of inverse dataset share.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
w AS (SELECT dataset, unnest(regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word FROM l),
c AS (SELECT dataset, word, count(*) AS n FROM w GROUP BY ALL),
s AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS datasets, (SELECT count(DISTINCT dataset) FROM c) AS total FROM c
),
scored AS (SELECT *, round(n * ln(CAST(total AS DOUBLE) / datasets), 6) AS score FROM s),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0
)
SELECT dataset, CAST(rank AS INTEGER) AS rank, word, n, datasets, score FROM ranked WHERE rank <= 10
