-- Objects with at most two users.
SELECT object_name, count(DISTINCT user_name) AS users, count(*) AS accesses,
       list_sort(list(DISTINCT user_name)) AS user_list
FROM feed_events
WHERE object_name <> ''
GROUP BY object_name
HAVING users <= 2
