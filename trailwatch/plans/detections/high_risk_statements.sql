-- Statements that destroy data or change privileges.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'High-risk statement' AS detection_name,
       'HighRiskStatement' AS risk_category,
       80 AS anomaly_score
FROM structured_events
WHERE regexp_matches(statement,
          '(?i)\b(DROP|TRUNCATE|GRANT|REVOKE|DENY|ALTER\s+TABLE|ALTER\s+ROLE|'
          || 'ALTER\s+AUTHORIZATION|ADD\s+MEMBER|CREATE\s+USER)\b')
   OR (regexp_matches(statement, '(?i)\bDELETE\b')
       AND regexp_matches(statement,
               '(?i)(^|[^a-z0-9])(Transactions|PaymentInstructions|WireTransfers)($|[^a-z0-9])'))
