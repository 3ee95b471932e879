-- One sorted, duplicate-free, symmetric friend list per id of the graph.
WITH e AS (SELECT user_id AS u, unnest(friends) AS v FROM friend_lists),
ids AS (SELECT user_id AS id FROM friend_lists UNION SELECT v FROM e),
links AS (SELECT u, v FROM e WHERE u <> v UNION SELECT v, u FROM e WHERE u <> v)
SELECT id AS user_id, coalesce(list(v ORDER BY v) FILTER (WHERE v IS NOT NULL), []::BIGINT[]) AS friends
FROM ids LEFT JOIN links ON ids.id = links.u
GROUP BY id
