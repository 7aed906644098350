-- The stored log once both live feeds are used up.
SELECT *, event_time::DATE AS event_date
FROM (SELECT * FROM structured_events UNION ALL BY NAME SELECT * FROM host_log_events)
