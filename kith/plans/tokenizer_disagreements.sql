-- Words whose counts differ between the four tokenizers, per dataset.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
w AS (
    SELECT 'space' AS mode, dataset, unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l
    UNION ALL SELECT 'space_lf', dataset, unnest(regexp_split_to_array(line, '[ \n]')) FROM l
    UNION ALL SELECT 'ascii_ws', dataset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) FROM l
    UNION ALL SELECT 'unicode_ws', dataset, unnest(regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) FROM l
),
c AS (SELECT mode, dataset, word, count(*) AS n FROM w GROUP BY mode, dataset, word),
p AS (
    SELECT dataset, word,
           coalesce(sum(n) FILTER (WHERE mode = 'space'), 0) AS n_space,
           coalesce(sum(n) FILTER (WHERE mode = 'space_lf'), 0) AS n_space_lf,
           coalesce(sum(n) FILTER (WHERE mode = 'ascii_ws'), 0) AS n_ascii_ws,
           coalesce(sum(n) FILTER (WHERE mode = 'unicode_ws'), 0) AS n_unicode_ws
    FROM c GROUP BY dataset, word
)
SELECT dataset, word, CAST(n_space AS BIGINT) AS n_space, CAST(n_space_lf AS BIGINT) AS n_space_lf,
       CAST(n_ascii_ws AS BIGINT) AS n_ascii_ws, CAST(n_unicode_ws AS BIGINT) AS n_unicode_ws
FROM p WHERE NOT (n_space = n_space_lf AND n_space = n_ascii_ws AND n_space = n_unicode_ws)
