-- One undirected edge per listed friend, smaller id first, repeats kept.
SELECT least(user_id, f) AS user_a, greatest(user_id, f) AS user_b
FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
