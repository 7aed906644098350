-- Look-ups of VIP customers per user and ten minutes.
SELECT user_name, time_bucket(INTERVAL 10 MINUTES, event_time) AS bucket_start,
       count(*) AS vip_accesses
FROM structured_events
WHERE regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
  AND regexp_matches(statement, '(?i)(^|[^a-z0-9])VIPFlag($|[^a-z0-9])')
GROUP BY 1, 2
