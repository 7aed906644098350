-- Administrators in customers' private data outside business hours.
SELECT record_id, event_time, user_name, database_name, object_name, statement
FROM profiled_events
WHERE is_privileged AND user_key <> 'breakglass_admin'
  AND (hour(event_time) < 6 OR hour(event_time) >= 18)
  AND (regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
       OR regexp_matches(statement,
              '(?i)(^|[^a-z0-9])(SalaryBand|CreditScore|InternalRiskComment)($|[^a-z0-9])'))
