-- Ids of the graph without a recommendation row, and whether they own a list.
WITH lists AS (SELECT row_number() OVER () AS lid, user_id, friends FROM friend_lists),
items AS (SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists),
pairs AS (
    SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b
    FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos GROUP BY 1, 2
),
cand AS (
    SELECT * FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM items d WHERE least(d.user_id, d.f) = p.a AND greatest(d.user_id, d.f) = p.b)
),
served AS (SELECT a AS user_id FROM cand UNION SELECT b FROM cand),
ids AS (
    SELECT user_id, bool_or(has_row) AS has_row
    FROM (SELECT user_id, true AS has_row FROM friend_lists UNION ALL SELECT f, false FROM items)
    GROUP BY user_id
)
SELECT user_id, has_row FROM ids WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.user_id = ids.user_id)
