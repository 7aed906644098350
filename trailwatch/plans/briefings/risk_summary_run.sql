-- The evidence for the daily summary, with its worst 20 rows marked.
SELECT *,
       row_number() OVER (
           ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id, origin
       ) <= 20 AS in_report
FROM (
    SELECT 'history' AS origin, record_id, event_time, user_name, database_name, object_name,
           client_ip, left(statement, 300) AS statement, risk_category, detection_name,
           anomaly_score
    FROM labelled_history
    WHERE event_time > '2025-03-30' AND event_time <= '2025-04-01' AND detection_name <> 'None'
    UNION ALL
    SELECT 'live', record_id, event_time, user_name, database_name, object_name, client_ip,
           left(statement, 300),
           CASE WHEN is_break_glass THEN 'BreakGlass'
                WHEN is_customer_data THEN 'SensitiveDataAccess'
                ELSE 'HighRiskStatement' END,
           CASE WHEN is_break_glass THEN 'Break-glass account used'
                WHEN is_customer_data THEN 'Sensitive object access'
                ELSE 'High-risk statement' END,
           80
    FROM risky_events
)
