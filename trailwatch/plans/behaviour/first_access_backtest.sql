-- First-time accesses per day and look-back, each day replayed on its own.
WITH taken AS (
    SELECT user_name, object_name, event_time
    FROM enriched_events
    WHERE is_sensitive_object AND object_name <> ''
), replays AS (
    SELECT midnight, unnest([7, 30, 90]) AS lookback_days
    FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-01', INTERVAL 1 DAY)
        AS days(midnight)
), judged AS (
    SELECT midnight, lookback_days, recent.user_name,
           NOT EXISTS (
               SELECT 1 FROM taken AS past
               WHERE past.user_name = recent.user_name AND past.object_name = recent.object_name
                 AND past.event_time BETWEEN midnight - lookback_days * INTERVAL 1 DAY
                                         AND midnight - INTERVAL 1 DAY) AS is_flagged
    FROM replays
    LEFT JOIN taken AS recent ON event_time > midnight - INTERVAL 1 DAY AND event_time <= midnight
)
SELECT midnight::DATE AS as_of_date, lookback_days,
       count(user_name) AS recent_rows,
       count(user_name) FILTER (is_flagged) AS flagged_rows,
       count(DISTINCT user_name) FILTER (is_flagged) AS flagged_users
FROM judged
GROUP BY ALL
