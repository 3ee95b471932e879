-- Per dataset, ASCII white-space word counts as word-tab-count lines numbered in word order.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
c AS (SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM l) GROUP BY dataset, word)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY word) AS position,
       word || chr(9) || CAST(n AS VARCHAR) AS line
FROM c
