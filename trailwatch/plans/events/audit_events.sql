-- The events of all three feeds.
SELECT * EXCLUDE (feed) FROM feed_events
