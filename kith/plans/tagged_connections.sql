-- Second-degree pairs tagged 1 and direct edges tagged -1, as one bag.
WITH lists AS (SELECT row_number() OVER () AS lid, user_id, friends FROM friend_lists),
items AS (SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists)
SELECT least(x.f, y.f) AS user_a, greatest(x.f, y.f) AS user_b, 1 AS tag
FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos
UNION ALL
SELECT least(user_id, f), greatest(user_id, f), -1 FROM items
