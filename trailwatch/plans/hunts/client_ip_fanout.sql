-- Users with two or more addresses.
SELECT user_name, count(DISTINCT client_ip) AS ip_count,
       list_sort(list(DISTINCT client_ip))[:20] AS ips
FROM feed_events
WHERE client_ip <> ''
GROUP BY user_name
HAVING ip_count >= 2
