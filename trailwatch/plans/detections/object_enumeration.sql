-- Eight or more different objects per user and five minutes.
-- omits: reason, recommended_action
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS event_time, user_name,
       count(DISTINCT object_name) AS distinct_objects,
       list_sort(list(DISTINCT object_name))[:15] AS objects,
       'High velocity object enumeration' AS detection_name,
       'BehaviorAnomaly' AS risk_category,
       (50 + distinct_objects)::INTEGER AS anomaly_score
FROM structured_events
WHERE object_name <> ''
GROUP BY 1, 2
HAVING distinct_objects >= 8
