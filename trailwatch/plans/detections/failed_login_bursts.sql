-- Five or more failed logins per user, database and five minutes.
-- omits: reason, recommended_action
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS event_time, user_name, database_name,
       count(*) AS failed_logins,
       list(statement ORDER BY statement)[:3] AS sample_statements,
       'Failed login burst' AS detection_name,
       'Authentication' AS risk_category,
       60 AS anomaly_score
FROM structured_events
WHERE action_name IN ('LOGIN FAILED', 'DATABASE AUTHENTICATION FAILED')
GROUP BY 1, 2, 3
HAVING count(*) >= 5
