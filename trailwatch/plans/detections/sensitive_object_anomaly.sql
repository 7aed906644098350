-- Recent accesses to customer data that are not in the user's baseline.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Sensitive object access anomaly' AS detection_name,
       'SensitiveDataAccess' AS risk_category,
       70 AS anomaly_score
FROM structured_events
ANTI JOIN (
    SELECT user_name, object_name
    FROM structured_events
    WHERE event_time BETWEEN '2025-03-25' AND '2025-03-31'
      AND regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
) USING (user_name, object_name)
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
  AND regexp_matches(object_name || ' ' || statement,
          '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
