-- The stored detections once the feed is used up.
SELECT record_id, event_time, user_name, database_name, object_name, risk_category,
       detection_name, anomaly_score, behavior_explanation
FROM enriched_events
WHERE feed = 'structured' AND detection_name <> 'None'
