-- The 25 most suspicious events of the last 30 days.
SELECT record_id, source_type, event_time, user_name, object_name, detection_name, risk_category,
       anomaly_score, behavior_explanation
FROM enriched_events
WHERE event_time >= '2025-03-02' AND detection_name <> 'None'
ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id
LIMIT 25
