-- The events of all feeds per quarter-hour.
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS bucket_start, count(*) AS events
FROM feed_events
GROUP BY ALL
