-- Each event once per hunt that it meets.
SELECT hunt, record_id, event_time, user_name, database_name, schema_name, object_name,
       action_name, risk_category, statement
FROM (
    SELECT 'off_hours_privileged' AS hunt, * FROM enriched_events
    WHERE is_privileged_user AND is_after_hours
    UNION ALL
    SELECT 'change_trail', * FROM enriched_events
    WHERE risk_category IN ('PermissionChange', 'SchemaChange')
    UNION ALL
    SELECT 'first_sensitive_access', * FROM enriched_events
    WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
      AND is_sensitive_object AND NOT is_known
    UNION ALL
    SELECT 'duty_breach', * FROM enriched_events
    WHERE is_sensitive_object AND object_name <> '' AND profile_name = user_name
      AND role_name IN ('payments_analyst', 'fraud_analyst', 'reporting') AND allowed IS NOT NULL
      AND NOT regexp_matches(object_name, allowed_pattern)
      AND NOT regexp_matches(schema_name, allowed_pattern)
)
