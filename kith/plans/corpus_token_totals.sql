-- Per dataset and tokenizer: lines, tokens, distinct words and empty tokens.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
w AS (
    SELECT 'space' AS mode, dataset, unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM l
    UNION ALL SELECT 'space_lf', dataset, unnest(regexp_split_to_array(line, '[ \n]')) FROM l
    UNION ALL SELECT 'ascii_ws', dataset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) FROM l
    UNION ALL SELECT 'unicode_ws', dataset, unnest(regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) FROM l
),
c AS (SELECT mode, dataset, word, count(*) AS n FROM w GROUP BY mode, dataset, word),
modes AS (SELECT unnest(['space', 'space_lf', 'ascii_ws', 'unicode_ws']) AS mode),
lines AS (SELECT dataset, count(*) AS lines FROM l GROUP BY dataset),
s AS (
    SELECT dataset, mode, sum(n) AS tokens, count(*) AS distinct_words,
           coalesce(sum(n) FILTER (WHERE word = ''), 0) AS empty_tokens
    FROM c GROUP BY dataset, mode
)
SELECT g.dataset, g.mode, CAST(g.lines AS BIGINT) AS lines,
       CAST(coalesce(s.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(s.distinct_words, 0) AS BIGINT) AS distinct_words,
       CAST(coalesce(s.empty_tokens, 0) AS BIGINT) AS empty_tokens
FROM (SELECT * FROM lines, modes) g LEFT JOIN s USING (dataset, mode)
