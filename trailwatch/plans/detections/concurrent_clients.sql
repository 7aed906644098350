-- Two or more clients per user and five minutes.
SELECT user_name, time_bucket(INTERVAL 5 MINUTES, event_time) AS bucket_start,
       count(DISTINCT client) AS distinct_clients,
       list_sort(list(DISTINCT client))[:10] AS client_list
FROM (SELECT *, client_ip || '|' || application_name AS client FROM structured_events)
WHERE client <> '|'
GROUP BY 1, 2
HAVING distinct_clients >= 2
