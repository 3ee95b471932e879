-- Every two positions of one list as an unordered pair, repeats kept.
WITH lists AS (SELECT row_number() OVER () AS lid, friends FROM friend_lists),
items AS (SELECT lid, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists)
SELECT least(x.f, y.f) AS user_a, greatest(x.f, y.f) AS user_b
FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos
