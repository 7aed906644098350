-- The serious stored anomalies in the core banking databases.
SELECT record_id, event_time, source_type, user_name, database_name, object_name, action_name,
       detection_name, risk_category, anomaly_score, behavior_explanation, statement
FROM labelled_history
WHERE event_time >= '2025-03-02'
  AND source_type IN ('History', 'AzureSQL')
  AND risk_category IN ('SensitiveDataAccess', 'PermissionChange', 'BreakGlass',
                        'SegregationOfDuties')
  AND database_name IN ('ledger', 'cards', 'lending')
  AND detection_name NOT IN ('', 'None')
ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id
LIMIT 500
