-- Recommendations without the friendships whose ids end in digits adding up to 0 or 10, tested on these.
WITH lists AS (
    SELECT row_number() OVER () AS lid, user_id,
           list_filter(friends, lambda f: f = user_id OR abs(f % 10) + abs(user_id % 10) NOT IN (0, 10)) AS friends
    FROM friend_lists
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
),
links AS (SELECT user_id AS u, unnest(friends) AS v FROM friend_lists),
tests AS (
    SELECT DISTINCT u, v FROM (SELECT u, v FROM links UNION ALL SELECT v, u FROM links)
    WHERE u <> v AND abs(u % 10) + abs(v % 10) IN (0, 10)
),
found AS (
    SELECT t.u, t.v, min(rn) AS rn FROM tests t LEFT JOIN ranked r ON r.user_id = t.u AND r.candidate_id = t.v GROUP BY ALL
),
ks AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS k)
SELECT k, count(u) AS tests, count(CASE WHEN rn <= k THEN 1 END) AS hits, count(DISTINCT u) AS users,
       count(DISTINCT CASE WHEN rn <= k THEN u END) AS users_hit,
       count(CASE WHEN rn <= k THEN 1 END) / nullif(count(u), 0) AS recall,
       count(DISTINCT CASE WHEN rn <= k THEN u END) / nullif(count(DISTINCT u), 0) AS hit_rate
FROM ks LEFT JOIN found ON true GROUP BY k
