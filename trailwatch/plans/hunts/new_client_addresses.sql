-- Recent pairs of user and address that are not in the baseline.
SELECT user_name, client_ip, min(event_time) AS first_seen, count(*) AS events
FROM feed_events
ANTI JOIN (
    SELECT user_name, client_ip
    FROM feed_events
    WHERE event_time BETWEEN '2025-03-25' AND '2025-03-31'
) USING (user_name, client_ip)
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01' AND client_ip <> ''
GROUP BY 1, 2
