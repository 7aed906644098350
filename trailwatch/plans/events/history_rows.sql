-- Every history row under plain names, with or without an event time.
SELECT record_id,
       coalesce(source_type_s, '') AS source_type,
       event_time_t AT TIME ZONE 'UTC' AS event_time,
       coalesce(server_name_s, '') AS server_name,
       coalesce(database_name_s, '') AS database_name,
       coalesce(user_name_s, '') AS user_name,
       coalesce(client_ip_s, '') AS client_ip,
       coalesce(application_name_s, '') AS application_name,
       coalesce(action_s, '') AS action_name,
       coalesce(object_name_s, '') AS object_name,
       coalesce(schema_name_s, '') AS schema_name,
       coalesce(statement_s, '') AS statement,
       coalesce(risk_category_s, '') AS risk_category,
       coalesce(detection_name_s, '') AS detection_name,
       is_privileged_user_b AS is_privileged_user,
       is_sensitive_object_b AS is_sensitive_object,
       is_after_hours_b AS is_after_hours,
       try_cast(trunc(anomaly_score_d) AS INTEGER) AS anomaly_score,
       coalesce(behavior_explanation_s, '') AS behavior_explanation,
       time_generated AT TIME ZONE 'UTC' AS loaded_at
FROM audit_history
