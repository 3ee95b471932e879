-- Scored pairs that no list links directly.
WITH lists AS (SELECT row_number() OVER () AS lid, user_id, friends FROM friend_lists),
items AS (SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists),
pairs AS (
    SELECT least(x.f, y.f) AS user_a, greatest(x.f, y.f) AS user_b, count(*) AS mutual_friends
    FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos GROUP BY 1, 2
)
SELECT * FROM pairs p
WHERE NOT EXISTS (
    SELECT 1 FROM items d
    WHERE least(d.user_id, d.f) = p.user_a AND greatest(d.user_id, d.f) = p.user_b
)
