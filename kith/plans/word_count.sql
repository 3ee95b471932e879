-- Occurrences of each single-space token over the whole corpus.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l) GROUP BY word
