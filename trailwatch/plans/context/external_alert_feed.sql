-- The last week's named alerts from other tools.
SELECT alert_id, time_generated AT TIME ZONE 'UTC' AS alert_time, alert_name,
       coalesce(alert_severity, '') AS alert_severity,
       coalesce(entities, '') AS entities
FROM security_alerts
WHERE alert_time > '2025-03-25' AND alert_time <= '2025-04-01' AND alert_name <> ''
