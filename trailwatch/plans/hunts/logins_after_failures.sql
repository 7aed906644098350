-- Instants with a successful login after five or more failures in the ten minutes up to it.
WITH successes AS (
    SELECT user_name, event_time, count(*) AS logins
    FROM feed_events
    WHERE action_name IN ('LOGIN SUCCEEDED', 'DATABASE AUTHENTICATION SUCCEEDED')
    GROUP BY ALL
)
SELECT successes.*, count(*) AS failures_before
FROM successes
JOIN feed_events AS attempts
    ON attempts.user_name = successes.user_name
   AND attempts.event_time >= successes.event_time - INTERVAL 10 MINUTES
   AND attempts.event_time <= successes.event_time
WHERE action_name IN ('LOGIN FAILED', 'DATABASE AUTHENTICATION FAILED')
GROUP BY ALL
HAVING failures_before >= 5
