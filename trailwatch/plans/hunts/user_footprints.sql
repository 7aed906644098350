-- Each user's activity over all feeds.
SELECT user_name, is_privileged_user,
       count(*) AS events,
       count(DISTINCT object_name) AS distinct_objects,
       count(*) FILTER (is_sensitive_object) AS sensitive_hits,
       count(*) FILTER (is_after_hours) AS after_hours,
       count(DISTINCT client_ip) AS distinct_client_ips,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM enriched_events
GROUP BY ALL
