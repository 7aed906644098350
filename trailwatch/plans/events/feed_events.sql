-- The events of all three feeds, each marked with its feed.
SELECT 'structured' AS feed, * EXCLUDE (succeeded, affected_rows) FROM structured_events
UNION ALL
SELECT 'host', * FROM host_log_events
UNION ALL
SELECT 'history', record_id, source_type, coalesce(event_time, loaded_at), server_name,
       database_name, user_name, client_ip, application_name, action_name, object_name,
       schema_name, statement, statement
FROM history_rows
