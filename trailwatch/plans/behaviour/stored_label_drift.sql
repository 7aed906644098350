-- Stored detections against computed ones.
SELECT stored.detection_name AS stored_detection,
       computed.detection_name AS computed_detection,
       count(*) AS events,
       avg(stored.anomaly_score) AS mean_stored_score,
       avg(computed.anomaly_score) AS mean_computed_score
FROM labelled_history AS stored
JOIN (
    SELECT DISTINCT record_id, detection_name, anomaly_score
    FROM enriched_events
    WHERE feed = 'history'
) AS computed USING (record_id)
GROUP BY ALL
