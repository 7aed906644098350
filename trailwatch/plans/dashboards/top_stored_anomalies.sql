-- The 25 anomalies with the highest stored scores.
SELECT record_id, event_time, user_name, object_name, detection_name, risk_category, anomaly_score,
       behavior_explanation
FROM labelled_history
WHERE event_time >= '2025-03-02' AND detection_name NOT IN ('', 'None')
ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id
LIMIT 25
