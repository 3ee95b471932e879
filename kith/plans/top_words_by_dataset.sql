-- The ten most frequent single-space words of each dataset, ties by word.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
c AS (SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l) GROUP BY dataset, word),
r AS (SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
SELECT * FROM r WHERE rank <= 10
