-- The five-minute buckets in which a counting alert rule reaches its minimum.
SELECT if(action_name = 'BATCH COMPLETED', 'volume_spike', 'failed_logins') AS rule_name,
       if(action_name = 'BATCH COMPLETED', 50, 5) AS minimum,
       user_name, bucket_start,
       count(*) AS events,
       count(*) FILTER (received <= bucket_start + INTERVAL 10 MINUTES) AS seen_rows,
       max(received) AS last_received_at
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) AS bucket_start FROM received_events)
WHERE action_name IN ('BATCH COMPLETED', 'LOGIN FAILED', 'DATABASE AUTHENTICATION FAILED')
GROUP BY 1, 2, 3, 4
HAVING events >= minimum
