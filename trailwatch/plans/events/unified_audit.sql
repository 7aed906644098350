-- The unified audit table.
SELECT record_id, source_type, event_time, server_name, database_name, user_name, client_ip,
       application_name, action_name, object_name, schema_name, statement, risk_category,
       detection_name, is_privileged_user, is_sensitive_object, is_after_hours,
       is_new_object_for_user, is_outside_expected_role, is_high_risk_statement, anomaly_score,
       behavior_explanation, raw_record
FROM enriched_events
