-- The category and detection of every event.
SELECT record_id, source_type, event_time, user_name, object_name, risk_category, detection_name
FROM enriched_events
