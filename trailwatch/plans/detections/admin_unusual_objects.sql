-- Administrators' recent accesses to business data that are not in their baseline.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Privileged unusual object access' AS detection_name,
       'SensitiveDataAccess' AS risk_category,
       75 AS anomaly_score
FROM profiled_events
ANTI JOIN (
    SELECT user_name, object_name
    FROM structured_events
    WHERE event_time BETWEEN '2025-03-25' AND '2025-03-31'
) USING (user_name, object_name)
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
  AND is_privileged AND user_key <> 'breakglass_admin'
  AND regexp_matches(object_name,
          '(?i)(^|[^a-z0-9])(SensitiveCustomerData|WireTransfers|SanctionsScreening|'
          || 'FraudSignals)($|[^a-z0-9])')
