-- Tokens of each distinct corpus line under the unicode_ws tokenizer, with 1-based positions.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
t AS (SELECT dataset, line_no, regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS toks FROM l)
SELECT dataset, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
