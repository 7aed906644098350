-- One note per detection and user, from its top finding.
-- omits: finding, recommendation, markdown
SELECT detection_name, user_name, count(*) OVER note AS findings, event_time, anomaly_score,
       format('UserName={}; ObjectName={}; RiskCategory={}', user_name,
              if(detector = 'object_enumeration', '', object_name), risk_category) AS evidence
FROM all_findings
WINDOW note AS (PARTITION BY detection_name, user_name)
QUALIFY row_number() OVER (
    note ORDER BY anomaly_score DESC NULLS LAST, event_time DESC, record_id, object_name) = 1
