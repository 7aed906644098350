-- The stored enumeration findings once the feed is used up.
SELECT event_time, user_name, distinct_objects, anomaly_score FROM object_enumeration
