-- Standard roles on sensitive tables.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Normal user accessing sensitive table' AS detection_name,
       'SensitiveDataAccess' AS risk_category,
       75 AS anomaly_score
FROM profiled_events
WHERE role_name IN ('customer_service', 'reporting', 'application')
  AND regexp_matches(object_name || ' ' || statement,
          '(?i)(^|[^a-z0-9])(SensitiveCustomerData|FraudSignals|WireTransfers|CustomerRiskScores|'
          || 'SanctionsScreening)($|[^a-z0-9])')
