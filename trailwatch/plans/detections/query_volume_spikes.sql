-- Fifty or more queries per user and five minutes.
SELECT user_name, time_bucket(INTERVAL 5 MINUTES, event_time) AS bucket_start,
       count(*) AS query_count,
       coalesce(sum(affected_rows), 0)::BIGINT AS total_rows
FROM structured_events
WHERE action_name = 'BATCH COMPLETED'
GROUP BY 1, 2
HAVING count(*) >= 50
