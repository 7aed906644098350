-- The 500 newest events, with a verdict.
SELECT record_id, event_time, user_name, is_privileged_user, client_ip, source_type, database_name,
       object_name, action_name, risk_category,
       if(risk_category <> 'Normal' OR is_after_hours, 'Review', 'Normal') AS verdict,
       statement
FROM enriched_events
ORDER BY event_time DESC, record_id
LIMIT 500
