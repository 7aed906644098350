-- The fullest five minutes across each bucket boundary that neither bucket alerts on.
WITH counted AS (
    SELECT if(action_name = 'BATCH COMPLETED', 'volume_spike', 'failed_logins') AS rule_name,
           if(action_name = 'BATCH COMPLETED', 50, 5) AS minimum,
           user_name, event_time,
           time_bucket(INTERVAL 5 MINUTES, event_time) + INTERVAL 5 MINUTES AS boundary
    FROM structured_events
    WHERE action_name IN ('BATCH COMPLETED', 'LOGIN FAILED', 'DATABASE AUTHENTICATION FAILED')
), spans AS (
    SELECT *, count(*) OVER ahead AS events, max(event_time) OVER ahead AS last_event
    FROM counted
    WINDOW ahead AS (PARTITION BY rule_name, user_name ORDER BY event_time
                     RANGE BETWEEN CURRENT ROW AND INTERVAL '299.999999 seconds' FOLLOWING)
)
SELECT rule_name, 2 AS severity, user_name, boundary, event_time AS first_event, last_event, events
FROM spans
WHERE events >= minimum
  AND NOT EXISTS (
      SELECT 1 FROM alert_burst_hits AS hit
      WHERE hit.rule_name = spans.rule_name AND hit.user_name = spans.user_name
        AND hit.bucket_start IN (boundary, boundary - INTERVAL 5 MINUTES))
QUALIFY row_number() OVER (
    PARTITION BY rule_name, user_name, boundary ORDER BY events DESC, event_time) = 1
