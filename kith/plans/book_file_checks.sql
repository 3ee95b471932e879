-- Validation profile of each download: size, byte-order mark, line ends and line counts.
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
per_file AS (
    SELECT url, fetched_at, count(*) AS lines,
           count(*) FILTER (WHERE piece <> '' AND try(decode(unhex(array_to_string(
               list_transform(string_split(piece, ''), lambda c: lpad(hex(ord(c)), 2, '0')), '')))) IS NULL) AS latin1_lines
    FROM x GROUP BY url, fetched_at
),
ends AS (
    SELECT url, fetched_at, octet_length(content) AS bytes,
           starts_with(latin, chr(239) || chr(187) || chr(191)) AS has_bom,
           (length(latin) - length(replace(latin, chr(13) || chr(10), ''))) // 2 AS crlf,
           length(latin) - length(replace(latin, chr(13), '')) AS cr,
           length(latin) - length(replace(latin, chr(10), '')) AS lf,
           octet_length(content) > 0 AND (suffix(latin, chr(13)) OR suffix(latin, chr(10))) AS final_line_end
    FROM t
)
SELECT e.url, e.fetched_at, CAST(e.bytes AS BIGINT) AS bytes, e.has_bom,
       CAST(e.crlf AS BIGINT) AS crlf_ends, CAST(e.cr - e.crlf AS BIGINT) AS cr_ends, CAST(e.lf - e.crlf AS BIGINT) AS lf_ends,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines, CAST(coalesce(p.latin1_lines, 0) AS BIGINT) AS latin1_lines,
       e.final_line_end
FROM ends e LEFT JOIN per_file p USING (url, fetched_at)
