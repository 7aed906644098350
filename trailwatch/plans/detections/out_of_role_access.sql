-- Sensitive objects outside the user's allowed schemas.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       array_to_string(allowed, ',') AS allowed_schemas,
       'Out-of-role data access' AS detection_name,
       'SegregationOfDuties' AS risk_category,
       70 AS anomaly_score
FROM profiled_events
WHERE regexp_matches(object_name,
          '(?i)(^|[^a-z0-9])(SensitiveCustomerData|FraudSignals|WireTransfers|SanctionsScreening|'
          || 'CustomerRiskScores|EmployeeAccessProfiles|AccessRequests)($|[^a-z0-9])')
  AND allowed IS NOT NULL
  AND NOT regexp_matches(object_name, allowed_pattern)
  AND NOT regexp_matches(statement, allowed_pattern)
