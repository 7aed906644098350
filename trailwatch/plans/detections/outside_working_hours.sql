-- Events outside the user's own working hours.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       hour(event_time)::INTEGER AS hour_of_day, start_hour, end_hour,
       'After-hours behavioural anomaly' AS detection_name,
       'BehaviorAnomaly' AS risk_category,
       55 AS anomaly_score
FROM profiled_events
WHERE if(start_hour <= end_hour,
         hour_of_day NOT BETWEEN start_hour AND end_hour - 1,
         hour_of_day BETWEEN end_hour AND start_hour - 1)
