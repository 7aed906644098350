-- The results of the five everyday searches.
SELECT search_name, record_id, source_type, event_time, user_name, object_name, action_name,
       risk_category, detection_name, anomaly_score, statement
FROM (
    SELECT 'last_hour' AS search_name, * FROM unified_audit
    WHERE event_time > '2025-03-31 23:00:00' AND event_time <= '2025-04-01'
    UNION ALL
    SELECT 'wire_deletes', * FROM unified_audit
    WHERE regexp_matches(statement, '(?i)(^|[^a-z0-9])DELETE($|[^a-z0-9])')
      AND regexp_matches(statement, '(?i)(^|[^a-z0-9])WireTransfers($|[^a-z0-9])')
    UNION ALL
    SELECT 'emergency_week', * FROM unified_audit
    WHERE event_time > '2025-03-25' AND event_time <= '2025-04-01'
      AND user_name = 'breakglass_admin'
    UNION ALL
    SELECT 'sanctions_grants', * FROM unified_audit
    WHERE regexp_matches(statement, '(?i)\b(GRANT|REVOKE)\b')
      AND regexp_matches(statement, '(?i)(^|[^a-z0-9])SanctionsScreening($|[^a-z0-9])')
    UNION ALL
    (SELECT 'worst_two_days', * FROM unified_audit
     WHERE event_time > '2025-03-30' AND event_time <= '2025-04-01'
       AND detection_name IN ('Permission escalation', 'Out-of-role data access')
     ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id
     LIMIT 50)
)
