-- The history rows that have an event time.
SELECT * EXCLUDE (loaded_at) FROM history_rows WHERE event_time IS NOT NULL
