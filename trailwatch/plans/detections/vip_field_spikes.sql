-- Reads of watched customer fields per user, object and ten minutes.
-- omits: reason, recommended_action
SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS event_time,
       user_name, database_name, object_name,
       count(*) AS hits,
       min(statement) AS statement,
       'VIP record access spike' AS detection_name,
       'SensitiveDataAccess' AS risk_category,
       (60 + hits)::INTEGER AS anomaly_score
FROM structured_events
WHERE regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
  AND regexp_matches(statement,
          '(?i)(^|[^a-z0-9])(VIPFlag|SalaryBand|CreditScore|InternalRiskComment)($|[^a-z0-9])')
GROUP BY 1, 2, 3, 4
