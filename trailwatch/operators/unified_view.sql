(as_of TIMESTAMP) RETURNS TABLE
COMMENT 'All stored audit events, flagged, labelled and scored against the week before as_of'
READS SQL DATA
RETURN
WITH action_codes AS ($action_codes),
host_records AS (
    SELECT *, regexp_replace(rendered_description, $statement_and_rest) AS other_fields
    FROM $host_event_log
    WHERE (source RLIKE $database_engine OR ' ' || rendered_description RLIKE $audit_words)
      AND ' ' || rendered_description RLIKE $audit_fields
),
host_events AS (
    SELECT record_id, time_generated, computer, rendered_description, event_date,
           regexp_extract(rendered_description, $statement_field, 1) AS statement,
           $host_fields
    FROM host_records
),
events (
    record_id, source_type, event_time, server_name, database_name, user_name, client_ip,
    application_name, action_name, object_name, schema_name, statement, raw_record, event_date
) AS (
    SELECT record_id, $host_source, time_generated, coalesce(computer, ''), database_name,
           user_name, client_ip, application_name, coalesce(action_name, action_code), object_name,
           schema_name, statement, rendered_description, date(event_date)
    FROM host_events LEFT JOIN action_codes USING (action_code)
    UNION ALL
    SELECT record_id, $structured_source, time_generated, coalesce(server_name, ''),
           coalesce(database_name, ''), coalesce(server_principal_name, ''),
           coalesce(client_ip, ''), coalesce(application_name, ''), coalesce(action_name, ''),
           coalesce(object_name, ''), coalesce(schema_name, ''), coalesce(statement, ''),
           coalesce(statement, ''), date(event_date)
    FROM $db_audit_log
    UNION ALL
    SELECT record_id, coalesce(source_type_s, ''), $history_time, coalesce(server_name_s, ''),
           coalesce(database_name_s, ''), coalesce(user_name_s, ''), coalesce(client_ip_s, ''),
           coalesce(application_name_s, ''), coalesce(action_s, ''), coalesce(object_name_s, ''),
           coalesce(schema_name_s, ''), coalesce(statement_s, ''), coalesce(statement_s, ''),
           date(event_date)
    FROM $audit_history
),
directory AS (
    SELECT *, array_remove(transform(split(lower(expected_schemas), ','), name -> trim(name)), '')
              AS listed
    FROM ($access_profiles)
),
profiles AS (
    SELECT lower(user_name) AS user_key,
           max_by(role_name, profile_id) AS role_name,
           max_by(is_privileged, profile_id) AS is_privileged,
           max_by(
               if(size(listed) = 0 OR array_contains(listed, $all_schemas), NULL, $scope_pattern),
               profile_id
           ) AS scope_pattern
    FROM directory
    GROUP BY lower(user_name)
),
baseline AS (
    SELECT DISTINCT user_name AS known_user, object_name AS known_object
    FROM events
    WHERE unix_micros(event_time)
              BETWEEN unix_micros(as_of) - $lookback AND unix_micros(as_of) - $recent
      AND unix_date(event_date) BETWEEN floor((unix_micros(as_of) - $lookback) / $day)
                                    AND floor((unix_micros(as_of) - $recent) / $day)
      AND concat(' ', object_name, '\n', statement) RLIKE $sensitive_objects
),
searched AS (
    SELECT *, $gist AS gist FROM events
),
flagged AS (
    SELECT *,
           concat(' ', object_name, '\n', gist) RLIKE $sensitive_objects AS is_sensitive_object,
           pmod(unix_micros(event_time), $day) DIV $hour
               NOT BETWEEN $opening_hour AND $closing_hour - 1 AS is_after_hours,
           gist RLIKE $high_risk_keywords AS is_high_risk_statement,
           array_contains($break_glass_accounts, lower(user_name)) AS is_break_glass
    FROM searched
),
classified AS (
    SELECT *,
           coalesce(is_privileged, false) AS is_privileged_user,
           is_sensitive_object AND object_name <> '' AND known_user IS NULL
               AS is_new_object_for_user,
           is_sensitive_object AND scope_pattern IS NOT NULL
               AND NOT (object_name RLIKE scope_pattern OR statement RLIKE scope_pattern)
               AS is_outside_expected_role,
           CASE
               WHEN gist RLIKE $permission_keywords
                 OR ' ' || action_name RLIKE $permission_actions THEN 'PermissionChange'
               WHEN is_break_glass THEN 'BreakGlass'
               WHEN gist RLIKE $schema_keywords
                 OR ' ' || action_name RLIKE $schema_actions THEN 'SchemaChange'
               WHEN is_sensitive_object THEN 'SensitiveDataAccess'
               WHEN gist RLIKE $modification_keywords THEN 'DataModification'
               WHEN concat(' ', action_name, '\n', gist) RLIKE $login_terms THEN 'Authentication'
               ELSE 'Normal'
           END AS risk_category
    FROM flagged
    LEFT JOIN profiles ON user_key = lower(user_name)
    LEFT JOIN baseline ON known_user = user_name AND known_object = object_name
)
SELECT record_id, source_type, event_time, server_name, database_name, user_name, client_ip,
       application_name, action_name, object_name, schema_name, statement, risk_category,
       CASE
           WHEN is_break_glass THEN 'Break-glass account used'
           WHEN is_privileged_user AND is_sensitive_object AND is_after_hours
               THEN 'DBA after-hours sensitive access'
           WHEN array_contains($front_line_roles, role_name) AND is_sensitive_object
               THEN 'Normal user accessing sensitive table'
           WHEN ' ' || object_name RLIKE $financial_objects AND gist RLIKE $delete_terms
               THEN 'Suspicious DELETE on financial object'
           WHEN risk_category = 'PermissionChange' THEN 'Permission escalation'
           WHEN is_outside_expected_role THEN 'Out-of-role data access'
           WHEN is_new_object_for_user THEN 'First-time sensitive object access'
           WHEN is_high_risk_statement THEN 'High-risk statement'
           ELSE $no_detection
       END AS detection_name,
       is_privileged_user, is_sensitive_object, is_after_hours, is_new_object_for_user,
       is_outside_expected_role, is_high_risk_statement,
       $score AS anomaly_score,
       $explanation AS behavior_explanation,
       raw_record, event_date
FROM classified
