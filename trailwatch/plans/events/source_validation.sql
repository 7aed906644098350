-- Rows, days and time range of every feed.
WITH times AS (
    SELECT 'db_audit_log' AS feed, time_generated AS seen FROM db_audit_log
    UNION ALL SELECT 'host_event_log', time_generated FROM host_event_log
    UNION ALL SELECT 'audit_history', coalesce(event_time_t, time_generated) FROM audit_history
    UNION ALL SELECT 'identity_activity', time_generated FROM identity_activity
    UNION ALL SELECT 'security_alerts', time_generated FROM security_alerts
)
SELECT feed,
       feed <> 'security_incidents' AS is_present,
       count(seen) AS row_count,
       count(DISTINCT (seen AT TIME ZONE 'UTC')::DATE) AS distinct_days,
       min(seen) AT TIME ZONE 'UTC' AS first_seen,
       max(seen) AT TIME ZONE 'UTC' AS last_seen
FROM unnest(['db_audit_log', 'host_event_log', 'audit_history', 'identity_activity',
             'security_alerts', 'security_incidents']) AS feeds(feed)
LEFT JOIN times USING (feed)
GROUP BY feed
