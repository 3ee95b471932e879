-- Word counts per dataset under all four tokenizers.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
w AS (
    SELECT 'space' AS mode, dataset, unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l
    UNION ALL SELECT 'space_lf', dataset, unnest(regexp_split_to_array(line, '[ \n]')) FROM l
    UNION ALL SELECT 'ascii_ws', dataset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) FROM l
    UNION ALL SELECT 'unicode_ws', dataset, unnest(regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) FROM l
),
c AS (SELECT mode, dataset, word, count(*) AS n FROM w GROUP BY mode, dataset, word)
SELECT * FROM c
