-- The queries per user and five minutes, under the user's role.
SELECT role_name, count(*) AS queries
FROM profiled_events
WHERE action_name = 'BATCH COMPLETED' AND role_name IS NOT NULL
GROUP BY role_name, user_name, time_bucket(INTERVAL 5 MINUTES, event_time)
