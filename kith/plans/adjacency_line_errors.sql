-- Every malformed adjacency line with the reason it fails to parse.
WITH p AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS fields FROM adjacency_lines
),
q AS (
    SELECT *, len(fields) > 1 AS has_tab,
           TRY_CAST(regexp_extract(fields[1], '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS uid,
           CASE WHEN len(fields) > 1 THEN fields[2] END AS second
    FROM p
),
r AS (
    SELECT *,
           coalesce(second <> '' AND list_bool_or(list_transform(string_split(second, ','),
               lambda x: TRY_CAST(regexp_extract(x, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) IS NULL)), false) AS bad_friend
    FROM q
)
SELECT file, line_no, line,
       CASE WHEN uid IS NULL THEN 'bad_user_id' WHEN NOT has_tab THEN 'no_tab' ELSE 'bad_friend_id' END AS reason
FROM r WHERE uid IS NULL OR NOT has_tab OR bad_friend
