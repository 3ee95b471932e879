-- Top ten non-friends per user by mutual friends, as a positional self-join of each list.
WITH lists AS (
    SELECT row_number() OVER () AS lid, user_id, friends FROM friend_lists
),
items AS (
    SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists
),
pairs AS (
    SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b, count(*) AS s
    FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos
    GROUP BY 1, 2
),
direct AS (
    SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM items
),
cand AS (
    SELECT p.* FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.a = p.a AND d.b = p.b)
),
mirrored AS (
    SELECT a AS user_id, b AS candidate_id, s FROM cand
    UNION ALL
    SELECT b AS user_id, a AS candidate_id, s FROM cand
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, candidate_id) AS rn
    FROM mirrored
)
SELECT user_id, list(candidate_id ORDER BY rn) AS recommendations
FROM ranked WHERE rn <= 10 GROUP BY user_id
