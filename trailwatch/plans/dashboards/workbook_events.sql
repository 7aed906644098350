-- Thirty days of history and live events. Live events have no detection, not even an empty one.
SELECT *, if(is_privileged, 'Privileged', 'Standard') AS user_class
FROM (SELECT * FROM labelled_history UNION ALL BY NAME SELECT * FROM structured_events)
LEFT JOIN profiles ON user_key = lower(user_name)
WHERE event_time >= '2025-03-02'
