-- The true numbers of users and addresses per object, by week and overall.
SELECT object_name, date_trunc('week', event_time)::DATE AS week_start,
       count(*) AS accesses,
       count(DISTINCT nullif(user_name, '')) AS users,
       count(DISTINCT nullif(client_ip, '')) AS client_ips
FROM feed_events
WHERE object_name <> ''
GROUP BY GROUPING SETS ((object_name, week_start), (object_name))
