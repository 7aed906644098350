-- The last day's 50 newest accesses to customer data.
SELECT record_id, event_time, user_name, database_name, object_name, client_ip,
       left(statement, 400) AS statement
FROM structured_events AS events
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
  AND (regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
       OR regexp_matches(events.statement,
              '(?i)(^|[^a-z0-9])(SalaryBand|CreditScore|InternalRiskComment|VIPFlag)($|[^a-z0-9])'))
ORDER BY event_time DESC, record_id
LIMIT 50
