-- The stored alerts once the feed is used up.
SELECT * FROM scheduled_alerts
