-- Front-line users' attempts on sensitive tables.
SELECT record_id, event_time, user_name, object_name, succeeded, statement
FROM profiled_events
WHERE role_name = 'customer_service'
  AND regexp_matches(object_name || ' ' || statement,
          '(?i)(^|[^a-z0-9])(SensitiveCustomerData|FraudSignals|WireTransfers|'
          || 'CustomerRiskScores)($|[^a-z0-9])')
