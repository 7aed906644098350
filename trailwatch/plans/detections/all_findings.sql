-- The findings of all sixteen detections.
-- omits: statement, reason, recommended_action
SELECT detector,
       if(detector IN ('high_risk_statements', 'unprivileged_sensitive_access',
                       'failed_login_bursts', 'break_glass_mentions', 'permission_escalation',
                       'schema_tampering'), 1, 2) AS layer,
       record_id, event_time, user_name,
       coalesce(database_name, '') AS database_name,
       coalesce(object_name, to_json(objects)::VARCHAR, '') AS object_name,
       detection_name, risk_category, anomaly_score
FROM (
    SELECT 'high_risk_statements' AS detector, * FROM high_risk_statements
    UNION ALL BY NAME
    SELECT 'unprivileged_sensitive_access' AS detector, * FROM unprivileged_sensitive_access
    UNION ALL BY NAME
    SELECT 'failed_login_bursts' AS detector, * FROM failed_login_bursts
    UNION ALL BY NAME
    SELECT 'break_glass_mentions' AS detector, * FROM break_glass_mentions
    UNION ALL BY NAME
    SELECT 'permission_escalation' AS detector, * FROM permission_escalation
    UNION ALL BY NAME
    SELECT 'schema_tampering' AS detector, * FROM schema_tampering
    UNION ALL BY NAME
    SELECT 'query_volume_anomaly' AS detector, * FROM query_volume_anomaly
    UNION ALL BY NAME
    SELECT 'sensitive_object_anomaly' AS detector, * FROM sensitive_object_anomaly
    UNION ALL BY NAME
    SELECT 'outside_working_hours' AS detector, * FROM outside_working_hours
    UNION ALL BY NAME
    SELECT 'out_of_role_access' AS detector, * FROM out_of_role_access
    UNION ALL BY NAME
    SELECT 'admin_unusual_objects' AS detector, * FROM admin_unusual_objects
    UNION ALL BY NAME
    SELECT 'object_enumeration' AS detector, * FROM object_enumeration
    UNION ALL BY NAME
    SELECT 'broad_risk_statements' AS detector, * FROM broad_risk_statements
    UNION ALL BY NAME
    SELECT 'break_glass_activity' AS detector, * FROM break_glass_activity
    UNION ALL BY NAME
    SELECT 'vip_field_spikes' AS detector, * FROM vip_field_spikes
    UNION ALL BY NAME
    SELECT 'cross_domain_access' AS detector, * FROM cross_domain_access
)
