-- The noisy detections, with a volume threshold per role and with exemptions.
WITH buckets AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS event_time, user_name, role_name,
           count(*) AS queries
    FROM profiled_events
    WHERE action_name = 'BATCH COMPLETED'
    GROUP BY 1, 2, 3
), limits AS (
    SELECT role_name, list(queries ORDER BY queries)[(99 * count(*) + 99) // 100] + 1 AS learned
    FROM buckets
    GROUP BY role_name
), found AS (
    SELECT 'outside_working_hours' AS detector, record_id, event_time, user_name
    FROM outside_working_hours
    UNION ALL BY NAME
    SELECT 'query_volume_anomaly' AS detector, event_time, user_name FROM query_volume_anomaly
    UNION ALL BY NAME
    SELECT 'object_enumeration' AS detector, event_time, user_name FROM object_enumeration
    UNION ALL BY NAME
    SELECT 'volume_spike' AS detector, event_time, user_name, queries,
           coalesce(learned, 50) AS threshold
    FROM buckets LEFT JOIN limits USING (role_name)
    WHERE queries >= threshold
)
SELECT detector, record_id, event_time, user_name, role_name, queries, threshold,
       coalesce(role_name = 'application', false) AS is_exempt
FROM found LEFT JOIN profiles ON user_key = lower(user_name)
