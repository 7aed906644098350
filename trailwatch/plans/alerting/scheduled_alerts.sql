-- The alerts of all seven rules, evaluated every five minutes over the last ten.
WITH hits AS (
    SELECT rule_name, severity, user_name, bucket_start FROM alert_burst_hits
    UNION ALL
    SELECT rule_name, severity, user_name, time_bucket(INTERVAL 5 MINUTES, event_time)
    FROM alert_row_hits
)
SELECT rule_name, severity, user_name, window_start,
       window_start + INTERVAL 10 MINUTES AS window_end,
       count(*) AS hits
FROM (SELECT *, unnest([bucket_start - INTERVAL 5 MINUTES, bucket_start]) AS window_start FROM hits)
GROUP BY ALL
