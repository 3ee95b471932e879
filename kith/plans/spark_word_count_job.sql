-- Single-space word counts of every book per dataset.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines)
SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l) GROUP BY dataset, word
