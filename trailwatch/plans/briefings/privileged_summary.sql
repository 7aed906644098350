-- What each privileged user did in the last day.
SELECT user_name, count(*) AS events, list_sort(list(DISTINCT object_name))[:15] AS objects,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM profiled_events
WHERE is_privileged AND event_time > '2025-03-31' AND event_time <= '2025-04-01'
GROUP BY user_name
