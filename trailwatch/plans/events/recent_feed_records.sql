-- The last hour's raw records of both live feeds.
SELECT *
FROM (
    SELECT 'db_audit_log' AS feed, record_id, time_generated AT TIME ZONE 'UTC' AS event_time,
           coalesce(database_name, '') AS database_name,
           coalesce(database_principal_name, '') AS database_principal_name,
           coalesce(action_name, '') AS action_name,
           coalesce(object_name, '') AS object_name,
           coalesce(statement, '') AS statement
    FROM db_audit_log
    UNION ALL BY NAME
    SELECT 'host_event_log' AS feed, record_id, time_generated AT TIME ZONE 'UTC' AS event_time,
           coalesce(computer, '') AS computer, event_code,
           coalesce(rendered_description, '') AS rendered_description
    FROM host_event_log
    WHERE source ILIKE 'mssql%'
)
WHERE event_time > '2025-03-31 23:00' AND event_time <= '2025-04-01'
