-- Every user's 20 newest events of the last day.
SELECT user_name,
       row_number() OVER (PARTITION BY user_name ORDER BY event_time DESC, record_id)::INTEGER
           AS evidence_rank,
       record_id, event_time, database_name, object_name, client_ip,
       left(statement, 400) AS statement
FROM structured_events
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
QUALIFY evidence_rank <= 20
