-- The rows per source and day that 90 days of retention keep and remove.
SELECT source_type,
       event_time::DATE AS event_date,
       count(*) FILTER (event_time >= '2025-01-01') AS rows_kept,
       count(*) FILTER (event_time < '2025-01-01') AS rows_removed
FROM feed_events
GROUP BY ALL
