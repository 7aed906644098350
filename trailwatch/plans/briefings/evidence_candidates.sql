-- The last day's events that get a detection from the score that needs no baseline.
WITH flagged AS (
    SELECT *,
           lower(user_name) = 'breakglass_admin' AS emergency,
           regexp_matches(object_name || ' ' || statement,
               '(?i)(^|[^a-z0-9])(SensitiveCustomerData|FraudSignals|WireTransfers|'
               || 'SanctionsScreening|CustomerRiskScores|AccessRequests|'
               || 'EmployeeAccessProfiles)($|[^a-z0-9])')
               AS sensitive,
           hour(event_time) < 6 OR hour(event_time) >= 18 AS late,
           regexp_matches(statement, '(?i)\b(GRANT|ALTER\s+ROLE|ADD\s+MEMBER)\b') AS gives,
           regexp_matches(statement, '(?i)\bREVOKE\b') AS takes,
           gives OR takes OR regexp_matches(statement, '(?i)\b(DELETE|DROP|ALTER\s+TABLE)\b')
               AS risky
    FROM profiled_events
    WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
)
SELECT record_id, event_time, user_name, database_name, object_name, client_ip,
       left(statement, 400) AS statement,
       CASE
           WHEN gives OR takes THEN 'PermissionChange'
           WHEN emergency THEN 'BreakGlass'
           WHEN sensitive THEN 'SensitiveDataAccess'
           WHEN regexp_matches(flagged.statement, '(?i)\b(DELETE|UPDATE|INSERT)\b')
               THEN 'DataModification'
           ELSE 'Normal'
       END AS risk_category,
       CASE
           WHEN emergency THEN 'Break-glass account used'
           WHEN is_privileged AND sensitive AND late THEN 'DBA after-hours sensitive access'
           WHEN role_name = 'customer_service' AND sensitive
               THEN 'Normal user accessing sensitive table'
           WHEN regexp_matches(flagged.statement, '(?i)(^|[^a-z0-9])DELETE($|[^a-z0-9])')
            AND regexp_matches(object_name,
                    '(?i)(^|[^a-z0-9])(WireTransfers|Transactions|'
                    || 'PaymentInstructions)($|[^a-z0-9])')
               THEN 'Suspicious DELETE on financial object'
           WHEN gives THEN 'Permission escalation'
           WHEN risky THEN 'High-risk statement'
           WHEN sensitive THEN 'Sensitive object access'
       END AS detection_name,
       if(is_privileged, 20, 0) + if(sensitive, 30, 0) + if(late, 20, 0) + if(risky, 40, 0)
           + if(emergency, 50, 0) AS anomaly_score
FROM flagged
WHERE detection_name IS NOT NULL
