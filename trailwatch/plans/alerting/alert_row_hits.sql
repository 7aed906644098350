-- The events behind the five single-event alert rules.
WITH hits AS (
    SELECT 'high_risk_statement' AS rule_name, record_id
    FROM structured_events
    WHERE regexp_matches(statement,
              '(?i)\b(DROP|TRUNCATE|GRANT|REVOKE|ALTER\s+TABLE|ALTER\s+ROLE|'
              || 'ALTER\s+AUTHORIZATION|ADD\s+MEMBER)\b')
       OR (regexp_matches(statement, '(?i)\bDELETE\b')
           AND regexp_matches(statement, '(?i)Transactions|PaymentInstructions|WireTransfers'))
    UNION
    SELECT 'privileged_after_hours', record_id
    FROM profiled_events
    WHERE is_privileged AND (hour(event_time) < 6 OR hour(event_time) >= 18)
      AND (regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
           OR regexp_matches(statement,
                  '(?i)(^|[^a-z0-9])(SalaryBand|CreditScore|InternalRiskComment|'
                  || 'NationalIdentifier)($|[^a-z0-9])'))
    UNION SELECT 'sensitive_access', record_id FROM unprivileged_sensitive_access
    UNION SELECT 'break_glass', record_id FROM break_glass_mentions
    UNION SELECT 'permission_escalation', record_id FROM permission_escalation
)
SELECT rule_name, if(rule_name = 'break_glass', 0, 1) AS severity, record_id, event_time,
       user_name, database_name, object_name, action_name, statement
FROM structured_events JOIN hits USING (record_id)
