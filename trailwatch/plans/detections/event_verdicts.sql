-- Every event with the findings that cover it, by id or by having been counted into a bucket.
WITH covered AS (
    SELECT record_id, detector, layer, anomaly_score FROM all_findings WHERE record_id IS NOT NULL
    UNION ALL
    SELECT e.record_id, detector, layer, anomaly_score
    FROM all_findings f JOIN structured_events e
      ON f.record_id IS NULL AND e.user_name = f.user_name AND e.event_time >= f.event_time
    WHERE CASE detector
        WHEN 'failed_login_bursts' THEN e.event_time < f.event_time + INTERVAL 5 MINUTES
            AND e.database_name = f.database_name
            AND action_name IN ('LOGIN FAILED', 'DATABASE AUTHENTICATION FAILED')
        WHEN 'object_enumeration' THEN e.event_time < f.event_time + INTERVAL 5 MINUTES
            AND e.object_name <> ''
        WHEN 'query_volume_anomaly' THEN e.event_time < f.event_time + INTERVAL 15 MINUTES
            AND action_name = 'BATCH COMPLETED'
        WHEN 'vip_field_spikes' THEN e.event_time < f.event_time + INTERVAL 10 MINUTES
            AND e.database_name = f.database_name AND e.object_name = f.object_name
            AND regexp_matches(e.statement, '(?i)(^|[^a-z0-9])'
                || '(VIPFlag|SalaryBand|CreditScore|InternalRiskComment)($|[^a-z0-9])')
    END
), abnormal AS (
    SELECT record_id,
           ['rule', 'behaviour', 'both'][bit_or(layer)] AS verdict,
           list_sort(list(DISTINCT detector)) AS detectors,
           max(anomaly_score) AS top_score
    FROM covered
    GROUP BY record_id
)
SELECT record_id, event_time, user_name, client_ip, database_name, object_name, action_name,
       statement, coalesce(verdict, 'normal') AS verdict, coalesce(detectors, []) AS detectors,
       top_score
FROM structured_events LEFT JOIN abnormal USING (record_id)
