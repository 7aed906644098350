-- Who has touched which object, after three deliveries.
SELECT user_name, object_name,
       count(*) AS accesses,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       min(delivery) AS first_delivery,
       max(delivery) AS last_delivery
FROM (
    SELECT *, CASE WHEN received < '2025-03-25' THEN 1 WHEN received < '2025-03-31' THEN 2
                   ELSE 3 END AS delivery
    FROM received_events
)
WHERE object_name <> ''
GROUP BY ALL
