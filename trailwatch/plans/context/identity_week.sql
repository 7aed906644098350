-- What the identity service saw of each user in the last week.
SELECT coalesce(user_principal_name, '') AS user_name,
       max(investigation_priority) AS investigation_priority,
       count(*) AS identity_activities,
       list_sort(list(DISTINCT coalesce(activity_type, '')))[:10] AS activity_types
FROM (SELECT *, time_generated AT TIME ZONE 'UTC' AS event_time FROM identity_activity)
WHERE event_time > '2025-03-25' AND event_time <= '2025-04-01'
GROUP BY 1
