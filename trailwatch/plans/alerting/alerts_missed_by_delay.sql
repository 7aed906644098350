-- Hits whose rows arrive after the last evaluation that covers them.
SELECT rule_name, severity, user_name, bucket_start,
       count(*) AS total_rows,
       count(*) FILTER (received <= bucket_start + INTERVAL 10 MINUTES) AS seen_rows,
       max(received) AS last_received_at
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) AS bucket_start FROM alert_row_hits)
JOIN (SELECT DISTINCT record_id, received FROM received_events) USING (record_id)
GROUP BY 1, 2, 3, 4
HAVING seen_rows < total_rows
UNION ALL
SELECT rule_name, 2, user_name, bucket_start, events, seen_rows, last_received_at
FROM counted_buckets
WHERE seen_rows < minimum
