-- Lines added and removed by each repeated download of a url, as a difference of multisets of lines.
WITH files AS (SELECT url, fetched_at, content FROM book_files),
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
),
times AS (
    SELECT url, fetched_at, lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_at
    FROM (SELECT DISTINCT url, fetched_at FROM book_files)
),
repeated AS (SELECT * FROM times WHERE previous_at IS NOT NULL),
counted AS (SELECT url, fetched_at, line, count(*) AS n FROM decoded GROUP BY ALL),
sides AS (
    SELECT r.url, r.fetched_at, c.line, c.n AS now, 0 AS old
    FROM repeated r JOIN counted c ON c.url = r.url AND c.fetched_at = r.fetched_at
    UNION ALL
    SELECT r.url, r.fetched_at, c.line, 0, c.n FROM repeated r JOIN counted c ON c.url = r.url AND c.fetched_at = r.previous_at
),
lines AS (SELECT url, fetched_at, line, sum(now) AS now, sum(old) AS old FROM sides GROUP BY ALL),
sums AS (
    SELECT url, fetched_at, sum(old) AS lines_before, sum(now) AS lines_after,
           sum(greatest(now - old, 0)) AS added, sum(greatest(old - now, 0)) AS removed
    FROM lines GROUP BY ALL
)
SELECT r.url, r.fetched_at, r.previous_at, CAST(coalesce(lines_before, 0) AS BIGINT) AS lines_before,
       CAST(coalesce(lines_after, 0) AS BIGINT) AS lines_after, CAST(coalesce(added, 0) AS BIGINT) AS added,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed
FROM repeated r LEFT JOIN sums s ON s.url = r.url AND s.fetched_at = r.fetched_at
