-- The 20 busiest users of the last 30 days.
SELECT user_name, count(*) AS events, count(DISTINCT object_name) AS distinct_objects, user_class
FROM workbook_events
WHERE user_name <> ''
GROUP BY ALL
ORDER BY events DESC, user_name
LIMIT 20
