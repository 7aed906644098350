-- All events with their profile, flags, labels, score and explanation.
WITH flagged AS (
    SELECT *,
           coalesce(is_privileged, false) AS is_privileged_user,
           regexp_matches(object_name || ' ' || statement,
               '(?i)(^|[^a-z0-9])(SensitiveCustomerData|FraudSignals|WireTransfers|'
               || 'SanctionsScreening|CustomerRiskScores|PaymentInstructions|AccessRequests|'
               || 'EmployeeAccessProfiles)($|[^a-z0-9])')
               AS is_sensitive_object,
           hour(event_time) < 6 OR hour(event_time) >= 18 AS is_after_hours,
           regexp_matches(statement,
               '(?i)\b(DELETE|DROP|TRUNCATE|GRANT|REVOKE|DENY|ALTER\s+TABLE|ALTER\s+ROLE|'
               || 'ALTER\s+AUTHORIZATION|ADD\s+MEMBER|CREATE\s+USER)\b')
               AS is_high_risk_statement,
           lower(user_name) = 'breakglass_admin' AS is_break_glass
    FROM feed_events LEFT JOIN profiles ON user_key = lower(user_name)
), classified AS (
    SELECT *,
           bool_or(is_sensitive_object AND event_time BETWEEN '2025-03-25' AND '2025-03-31')
               OVER (PARTITION BY user_name, object_name) AS is_known,
           is_sensitive_object AND object_name <> '' AND NOT is_known AS is_new_object_for_user,
           is_sensitive_object AND allowed IS NOT NULL
               AND NOT regexp_matches(object_name, allowed_pattern)
               AND NOT regexp_matches(statement, allowed_pattern) AS is_outside_expected_role,
           CASE
               WHEN regexp_matches(statement,
                        '(?i)\b(GRANT|REVOKE|ALTER\s+ROLE|ADD\s+MEMBER|sp_addrolemember)\b')
                 OR regexp_matches(action_name,
                        '(?i)(^|[^a-z0-9])(PERMISSION CHANGE|ROLE MEMBER CHANGE)($|[^a-z0-9])')
                   THEN 'PermissionChange'
               WHEN is_break_glass THEN 'BreakGlass'
               WHEN regexp_matches(statement,
                        '(?i)\b(DROP|CREATE|ALTER\s+TABLE|ALTER\s+AUTHORIZATION)\b')
                 OR regexp_matches(action_name,
                        '(?i)(^|[^a-z0-9])SCHEMA OBJECT CHANGE($|[^a-z0-9])')
                   THEN 'SchemaChange'
               WHEN is_sensitive_object THEN 'SensitiveDataAccess'
               WHEN regexp_matches(statement, '(?i)\b(DELETE|UPDATE|INSERT)\b')
                   THEN 'DataModification'
               WHEN regexp_matches(action_name || ' ' || statement,
                        '(?i)(^|[^a-z0-9])LOGIN($|[^a-z0-9])')
                   THEN 'Authentication'
               ELSE 'Normal'
           END AS risk_category
    FROM flagged
)
SELECT *,
       CASE
           WHEN is_break_glass THEN 'Break-glass account used'
           WHEN is_privileged_user AND is_sensitive_object AND is_after_hours
               THEN 'DBA after-hours sensitive access'
           WHEN role_name = 'customer_service' AND is_sensitive_object
               THEN 'Normal user accessing sensitive table'
           WHEN regexp_matches(statement, '(?i)(^|[^a-z0-9])DELETE($|[^a-z0-9])')
            AND regexp_matches(object_name,
                    '(?i)(^|[^a-z0-9])(WireTransfers|Transactions|'
                    || 'PaymentInstructions)($|[^a-z0-9])')
               THEN 'Suspicious DELETE on financial object'
           WHEN risk_category = 'PermissionChange' THEN 'Permission escalation'
           WHEN is_outside_expected_role THEN 'Out-of-role data access'
           WHEN is_new_object_for_user THEN 'First-time sensitive object access'
           WHEN is_high_risk_statement THEN 'High-risk statement'
           ELSE 'None'
       END AS detection_name,
       if(is_privileged_user, 20, 0) + if(is_sensitive_object, 30, 0) + if(is_after_hours, 20, 0)
           + if(is_high_risk_statement, 40, 0) + if(is_outside_expected_role, 30, 0)
           + if(is_new_object_for_user, 25, 0) + if(is_break_glass, 50, 0) AS anomaly_score,
       concat_ws('; ',
                 CASE WHEN is_privileged_user THEN 'privileged user' END,
                 CASE WHEN is_sensitive_object THEN 'sensitive object' END,
                 CASE WHEN is_after_hours THEN 'after-hours' END,
                 CASE WHEN is_outside_expected_role THEN 'out-of-role for user' END,
                 CASE WHEN is_new_object_for_user THEN 'first-time access' END,
                 CASE WHEN is_high_risk_statement THEN 'high-risk statement' END,
                 '') AS behavior_explanation
FROM classified
