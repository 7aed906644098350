-- The arrival delays of the live feeds, per day.
-- omits: p50_seconds, p95_seconds, p99_seconds
SELECT feed, (time_generated AT TIME ZONE 'UTC')::DATE AS event_date,
       count(*) AS row_count,
       count(*) FILTER (received_at < time_generated) AS early_rows,
       count(*) FILTER (received_at > time_generated + INTERVAL 5 MINUTES) AS late_rows,
       max(epoch_us(received_at) - epoch_us(time_generated)) / 1e6 AS max_seconds
FROM (
    SELECT 'db_audit_log' AS feed, time_generated, received_at FROM db_audit_log
    UNION ALL
    SELECT 'host_event_log', time_generated, received_at FROM host_event_log
)
GROUP BY ALL
