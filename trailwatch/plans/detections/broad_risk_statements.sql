-- Risky statements by the wider net.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'High-risk statement anomaly' AS detection_name,
       'HighRiskStatement' AS risk_category,
       80 AS anomaly_score
FROM structured_events
WHERE regexp_matches(statement, '(?i)\b(DELETE|ALTER|DROP|GRANT|REVOKE|DENY|CREATE\s+USER)\b')
