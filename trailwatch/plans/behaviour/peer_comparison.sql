-- Each profile's last week against that of the others in its role.
WITH counts AS (
    SELECT profiles.user_key AS user_name, profiles.role_name,
           count(record_id) AS events,
           count(*) FILTER (is_sensitive_object) AS sensitive,
           count(*) FILTER (is_after_hours) AS after_hours
    FROM profiles
    LEFT JOIN enriched_events
        ON lower(enriched_events.user_name) = profiles.user_key
       AND event_time > '2025-03-25' AND event_time <= '2025-04-01'
    GROUP BY 1, 2
), measured AS (
    SELECT * FROM counts UNPIVOT (user_value FOR metric IN (events, sensitive, after_hours))
)
SELECT own.user_name, own.metric, own.role_name, own.user_value,
       count(peer.user_name) AS peers,
       avg(peer.user_value) AS peer_mean,
       avg((peer.user_value < own.user_value)::INTEGER) AS share_below
FROM measured AS own
LEFT JOIN measured AS peer
    ON peer.role_name = own.role_name AND peer.metric = own.metric
   AND peer.user_name <> own.user_name
GROUP BY ALL
