-- Owners with several lists, repeated ids, themselves in a list, or listed users who do not list them.
WITH own AS (
    SELECT user_id, count(*) AS list_rows, sum(len(friends) - len(list_distinct(friends))) AS repeated_entries,
           sum(len(list_filter(friends, lambda f: f = user_id))) AS self_links
    FROM friend_lists GROUP BY user_id
),
links AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists) WHERE f <> user_id),
one_way AS (
    SELECT user_id, count(*) AS n FROM links l
    WHERE NOT EXISTS (SELECT 1 FROM links b WHERE b.user_id = l.f AND b.f = l.user_id) GROUP BY user_id
)
SELECT user_id, list_rows, CAST(repeated_entries AS BIGINT) AS repeated_entries,
       CAST(self_links AS BIGINT) AS self_links, coalesce(n, 0) AS one_way_links
FROM own LEFT JOIN one_way USING (user_id)
WHERE list_rows > 1 OR repeated_entries > 0 OR self_links > 0 OR n > 0
