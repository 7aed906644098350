-- The totals of each user's bundle.
-- omits: kept_rows, bundle
SELECT user_name, count(*) AS total_rows, max(anomaly_score) AS top_score,
       first(record_id ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id)
           AS first_record_id
FROM evidence_candidates
GROUP BY user_name
