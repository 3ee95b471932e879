-- The ingested corpus table: lines of each dataset's latest download.
WITH files AS (
    SELECT regexp_extract(url, '[^/]*$') AS dataset, url, fetched_at, content FROM book_files
    WHERE (regexp_extract(url, '[^/]*$'), fetched_at, url) IN (
        SELECT (dataset, max_by(fetched_at, (fetched_at, url)), max_by(url, (fetched_at, url)))
        FROM (SELECT regexp_extract(url, '[^/]*$') AS dataset, fetched_at, url FROM book_files) GROUP BY dataset)
),
h AS (
    SELECT *, regexp_extract_all(hex(content), '..') AS hex_bytes FROM files
),
t AS (
    SELECT * EXCLUDE (hex_bytes),
           array_to_string(list_transform(hex_bytes, lambda b: chr(CAST('0x' || b AS INTEGER))), '') AS latin
    FROM h
),
b AS (
    SELECT *, CASE WHEN starts_with(latin, chr(239) || chr(187) || chr(191)) THEN substr(latin, 4) ELSE latin END AS body
    FROM t
),
p AS (
    SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces FROM b WHERE body <> ''
),
q AS (
    SELECT *, CASE WHEN suffix(body, chr(10)) OR suffix(body, chr(13)) THEN pieces[1:len(pieces) - 1] ELSE pieces END AS cut
    FROM p
),
x AS (
    SELECT *, unnest(cut) AS piece, generate_subscripts(cut, 1) AS n FROM q
),
decoded AS (
    SELECT *, CAST(n AS BIGINT) AS line_no,
           CASE WHEN piece = '' THEN '' ELSE coalesce(try(decode(unhex(array_to_string(
               list_transform(string_split(piece, ''), lambda c: lpad(hex(ord(c)), 2, '0')), '')))), piece) END AS line
    FROM x
)
SELECT dataset, line_no, line FROM decoded
