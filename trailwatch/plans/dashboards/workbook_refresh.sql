-- The workbook's tiles, timeline and split of users.
WITH tiles(label, is_severe) AS (
    VALUES ('DBA after-hours sensitive access', true), ('Break-glass account used', true),
           ('Suspicious DELETE on financial object', true), ('Permission escalation', true),
           ('Query volume anomaly', false), ('Out-of-role data access', false)
), overview AS (
    SELECT count(*) AS all_events,
           count(*) FILTER (detection_name NOT IN ('', 'None')) AS anomalies,
           count(*) FILTER (is_severe) AS high_risk_anomalies,
           count(*) FILTER (detection_name NOT IN ('', 'None') AND is_privileged_user)
               AS privileged_anomalies,
           count(*) FILTER (
               regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])'))
               AS sensitive_accesses,
           count(*) FILTER (lower(user_name) = 'breakglass_admin') AS break_glass_uses
    FROM workbook_events LEFT JOIN tiles ON label = detection_name
)
SELECT 'overview' AS panel, label, NULL::DATE AS event_date, events
FROM overview UNPIVOT (events FOR label IN (COLUMNS(*)))
UNION ALL
SELECT 'detections', label, NULL, count(detection_name)
FROM tiles LEFT JOIN workbook_events ON label = detection_name
GROUP BY label
UNION ALL
SELECT 'timeline', source_type, event_time::DATE, count(*)
FROM workbook_events WHERE detection_name IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'classes', user_class, NULL, count(*) FROM workbook_events WHERE user_name <> '' GROUP BY 2
