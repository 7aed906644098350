-- The last day's 25 strongest pieces of evidence.
SELECT * FROM evidence_candidates
ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id
LIMIT 25
