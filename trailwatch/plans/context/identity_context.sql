-- The last day's risky users, with their identity context.
-- omits: context_note
SELECT *
FROM (
    SELECT user_name, count(*) AS sql_events, max(event_time) AS last_seen,
           list_sort(list(DISTINCT object_name))[:10] AS objects
    FROM risky_events
    GROUP BY user_name
)
LEFT JOIN identity_week USING (user_name)
