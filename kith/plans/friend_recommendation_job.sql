-- Recommendation lines of the graph of all well-formed adjacency lines, numbered in user order.
WITH p AS (
    SELECT file, line_no, string_split(line, chr(9)) AS fields FROM adjacency_lines
),
q AS (
    SELECT file, line_no,
           TRY_CAST(regexp_extract(fields[1], '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT) AS user_id,
           CASE WHEN fields[2] = '' THEN []::BIGINT[]
                ELSE list_transform(string_split(fields[2], ','),
                     lambda x: TRY_CAST(regexp_extract(x, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?[0-9]+)[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS BIGINT)) END AS friends
    FROM p WHERE len(fields) > 1
),
lists AS (
    SELECT row_number() OVER () AS lid, user_id, friends FROM q
    WHERE user_id IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(friends, lambda x: x IS NULL)), false)
),
items AS (SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists),
pairs AS (
    SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b, count(*) AS s
    FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos GROUP BY 1, 2
),
cand AS (
    SELECT * FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM items d
                      WHERE least(d.user_id, d.f) = p.a AND greatest(d.user_id, d.f) = p.b)
),
mirrored AS (SELECT a AS user_id, b AS candidate_id, s FROM cand UNION ALL SELECT b, a, s FROM cand),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, candidate_id) AS rn FROM mirrored),
recs AS (SELECT user_id, list(candidate_id ORDER BY rn) AS recommendations FROM ranked WHERE rn <= 10 GROUP BY user_id)
SELECT row_number() OVER (ORDER BY user_id) AS position, user_id,
       CAST(user_id AS VARCHAR) || chr(9) || array_to_string(recommendations, ',') AS line
FROM recs
