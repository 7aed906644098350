-- What two purges in a row remove from each stored feed, and what they leave.
WITH stored AS (
    SELECT 'db_audit_log' AS feed, time_generated AT TIME ZONE 'UTC' AS moment FROM db_audit_log
    UNION ALL SELECT 'host_event_log', time_generated AT TIME ZONE 'UTC' FROM host_event_log
    UNION ALL SELECT 'identity_activity', time_generated AT TIME ZONE 'UTC' FROM identity_activity
    UNION ALL SELECT 'security_alerts', time_generated AT TIME ZONE 'UTC' FROM security_alerts
    UNION ALL SELECT 'audit_history', coalesce(event_time, loaded_at) FROM history_rows
    UNION ALL
    SELECT 'audit_history', coalesce(event_time_t, time_generated)
    FROM uploaded_records
    WHERE load_kind IN ('backfill', 'refresh')
), purges AS (
    SELECT unnest(['db_audit_log', 'host_event_log', 'audit_history', 'identity_activity',
                   'security_alerts']) AS feed,
           as_of, as_of - INTERVAL 90 DAYS AS cutoff, earlier_cutoff
    FROM (VALUES (TIMESTAMP '2025-04-01', TIMESTAMP '-infinity'),
                 (TIMESTAMP '2025-06-20 12:00:00', TIMESTAMP '2025-01-01'))
         AS times(as_of, earlier_cutoff)
)
SELECT feed, as_of,
       count(*) FILTER (moment >= earlier_cutoff AND moment < cutoff) AS rows_removed,
       count(*) FILTER (moment >= cutoff) AS rows_kept,
       min(moment) FILTER (moment >= cutoff) AS oldest_kept
FROM purges LEFT JOIN stored USING (feed)
GROUP BY feed, as_of
