-- Analysts in the data of other departments.
SELECT 'hr_access' AS rule_name, record_id, event_time, user_name, object_name, statement
FROM profiled_events
WHERE role_name = 'fraud_analyst'
  AND (regexp_matches(object_name,
           '(?i)(^|[^a-z0-9])(EmployeeAccessProfiles|SensitiveCustomerData)($|[^a-z0-9])')
       OR regexp_matches(statement, '(?i)(^|[^a-z0-9])hr\.')
       OR regexp_matches(statement,
              '(?i)(^|[^a-z0-9])(SalaryBand|EmployeeAccessProfiles)($|[^a-z0-9])'))
UNION ALL
SELECT 'sanctions_access', record_id, event_time, user_name, object_name, statement
FROM profiled_events
WHERE role_name = 'payments_analyst'
  AND regexp_matches(object_name || ' ' || statement,
          '(?i)(^|[^a-z0-9])(SanctionsScreening|FraudSignals)($|[^a-z0-9])')
