-- Per list owner: lines, list entries and generated second-degree pairs.
SELECT user_id, count(*) AS lines, sum(len(friends)) AS entries,
       sum(len(friends) * (len(friends) - 1) // 2) AS generated_pairs
FROM friend_lists GROUP BY user_id
