-- The history's 100 newest accesses to customer data.
SELECT record_id, event_time, user_name, database_name, object_name, statement
FROM labelled_history
WHERE event_time >= '2025-03-02'
  AND (regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
       OR regexp_matches(statement,
              '(?i)(^|[^a-z0-9])(SensitiveCustomerData|SalaryBand|CreditScore|'
              || 'InternalRiskComment|VIPFlag)($|[^a-z0-9])'))
ORDER BY event_time DESC, record_id
LIMIT 100
