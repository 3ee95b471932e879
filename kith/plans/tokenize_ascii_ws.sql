-- Tokens of each distinct corpus line under the ascii_ws tokenizer, with 1-based positions.
WITH l AS (SELECT DISTINCT dataset, line_no, line FROM book_lines),
t AS (SELECT dataset, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT dataset, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
