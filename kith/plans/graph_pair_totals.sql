-- Size measures of the recommendation work, in one row.
WITH lists AS (SELECT row_number() OVER () AS lid, user_id, friends FROM friend_lists),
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
per_user AS (SELECT user_id, least(count(*), 10) AS n FROM mirrored GROUP BY user_id)
SELECT
    CAST((SELECT coalesce(sum(len(friends) * (len(friends) - 1) // 2), 0) FROM friend_lists) AS BIGINT) AS generated_pairs,
    CAST((SELECT count(*) FROM pairs) AS BIGINT) AS distinct_pairs,
    CAST((SELECT count(*) FROM cand) AS BIGINT) AS candidate_pairs,
    CAST((SELECT coalesce(sum(len(friends)), 0) FROM friend_lists) AS BIGINT) AS direct_edges,
    CAST((SELECT count(*) FROM per_user) AS BIGINT) AS users_with_recommendations,
    CAST((SELECT count(*) FROM per_user WHERE n < 10) AS BIGINT) AS users_with_fewer_than_ten
