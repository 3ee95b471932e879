-- Per power-of-two bucket of list entries: users, users with recommendations, full lists of ten,
-- mean recommendations and mean best-candidate score.
WITH fl AS (
    SELECT user_id, list_filter(friends, lambda x: x IS NOT NULL) AS friends
    FROM friend_lists WHERE user_id IS NOT NULL AND friends IS NOT NULL
),
lists AS (SELECT row_number() OVER () AS lid, user_id, friends FROM fl),
items AS (SELECT lid, user_id, unnest(friends) AS f, generate_subscripts(friends, 1) AS pos FROM lists),
pairs AS (
    SELECT least(x.f, y.f) AS a, greatest(x.f, y.f) AS b, count(*) AS s
    FROM items x JOIN items y ON x.lid = y.lid AND x.pos < y.pos GROUP BY 1, 2
),
cand AS (
    SELECT * FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM items d WHERE least(d.user_id, d.f) = p.a AND greatest(d.user_id, d.f) = p.b)
),
mirrored AS (SELECT a AS user_id, b AS candidate_id, s FROM cand UNION ALL SELECT b, a, s FROM cand),
ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, candidate_id) AS rank, s
    FROM mirrored
),
top AS (SELECT user_id, count(*) AS recs, max(s) AS top_score FROM ranked WHERE rank <= 10 GROUP BY user_id),
ids AS (SELECT user_id FROM fl UNION SELECT unnest(friends) FROM fl),
degree AS (SELECT user_id, sum(len(friends)) AS d FROM fl GROUP BY user_id),
per_user AS (
    SELECT i.user_id, coalesce(degree.d, 0) AS d, coalesce(top.recs, 0) AS recs, top.top_score
    FROM ids i LEFT JOIN degree USING (user_id) LEFT JOIN top USING (user_id)
),
bucketed AS (
    SELECT CASE WHEN d = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (length(bin(CAST(d AS BIGINT))) - 1) END AS degree_low,
           recs, top_score
    FROM per_user
)
SELECT degree_low, CASE WHEN degree_low = 0 THEN 0 ELSE degree_low * 2 - 1 END AS degree_high,
       count(*) AS users, count(*) FILTER (WHERE recs > 0) AS users_with_recommendations,
       count(*) FILTER (WHERE recs >= 10) AS full_lists,
       avg(recs) AS mean_recommendations, avg(top_score) AS mean_top_score
FROM bucketed GROUP BY 1, 2
