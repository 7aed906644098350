-- The estate's daily queries against their baseline.
SELECT DATE '2025-03-02' + slot AS event_date, queries, period, baseline, score, anomaly
FROM volume_points
WHERE family = 'estate_days'
