-- Twenty or more events per user and minute.
SELECT user_name, date_trunc('minute', event_time) AS bucket_start, count(*) AS statements_per_min
FROM feed_events
GROUP BY 1, 2
HAVING count(*) >= 20
