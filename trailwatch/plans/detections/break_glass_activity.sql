-- Events by the emergency account.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Break-glass account used' AS detection_name,
       'BreakGlass' AS risk_category,
       100 AS anomaly_score
FROM structured_events
WHERE lower(user_name) = 'breakglass_admin'
