-- Unicode white-space word counts of every book per dataset.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines)
SELECT dataset, word, count(*) AS n FROM (SELECT dataset, unnest(regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word FROM l) GROUP BY dataset, word
