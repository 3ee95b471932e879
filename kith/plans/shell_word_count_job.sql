-- Per dataset, space and line-feed word counts as right-aligned count and word lines in word order.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
c AS (SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest(regexp_split_to_array(line, '[ \n]')) AS word FROM l) GROUP BY dataset, word)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY word) AS position,
       printf('%7d %s', n, word) AS line
FROM c
