-- Per user: friends, pairs of friends who are friends, and their share of all pairs.
WITH links AS (SELECT user_id AS u, unnest(friends) AS v FROM friend_lists),
f AS (SELECT DISTINCT u, v FROM (SELECT u, v FROM links UNION ALL SELECT v, u FROM links) WHERE u <> v),
ids AS (SELECT user_id FROM friend_lists UNION SELECT v FROM links),
n AS (SELECT u, count(*) AS friends FROM f GROUP BY u),
t AS (
    SELECT a.u, count(*) AS triangles FROM f a JOIN f b ON a.u = b.u AND a.v < b.v JOIN f c ON c.u = a.v AND c.v = b.v
    GROUP BY a.u
)
SELECT user_id, coalesce(friends, 0) AS friends, coalesce(triangles, 0) AS triangles,
       CASE WHEN friends > 1 THEN coalesce(triangles, 0) / (friends * (friends - 1) / 2) END AS clustering
FROM ids LEFT JOIN n ON n.u = user_id LEFT JOIN t ON t.u = user_id
