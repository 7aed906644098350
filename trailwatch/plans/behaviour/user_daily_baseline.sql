-- Each user's daily queries against their baseline.
SELECT user_name, DATE '2025-01-01' + slot AS event_date, queries, baseline, score, anomaly
FROM volume_points
WHERE family = 'user_days'
