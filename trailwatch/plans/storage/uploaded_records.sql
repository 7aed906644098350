-- The records of all acceptable uploads, shaped for the history log.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM history_uploads
), objects AS (
    SELECT upload_id, load_kind, received_at, unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS record_no
    FROM bodies
    WHERE len([1 FOR each IN items IF json_type(each) <> 'OBJECT']) = 0
), typed AS (
    SELECT *,
           map_from_entries([(k, json_extract_string(item, k)) FOR k IN json_keys(item)
                             IF json_type(item, k) = 'VARCHAR']) AS texts,
           CASE WHEN regexp_matches(texts['event_time'], '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$')
                THEN try_cast(texts['event_time'] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS happened
    FROM objects
)
SELECT load_kind,
       upload_id,
       record_no::INTEGER AS record_no,
       received_at AT TIME ZONE 'UTC' AS time_generated,
       happened AS event_time_t,
       'History' AS source_type_s,
       texts['server_name'] AS server_name_s,
       texts['database_name'] AS database_name_s,
       texts['user_name'] AS user_name_s,
       texts['client_ip'] AS client_ip_s,
       coalesce(texts['application_name'], 'SqlClient') AS application_name_s,
       texts['action'] AS action_s,
       texts['object_name'] AS object_name_s,
       string_split(object_name_s, '.')[1] AS schema_name_s,
       texts['statement'] AS statement_s,
       texts['risk_category'] AS risk_category_s,
       texts['detection_name'] AS detection_name_s,
       CASE WHEN json_type(item, 'is_privileged_user') = 'BOOLEAN'
            THEN (item ->> 'is_privileged_user')::BOOLEAN END AS is_privileged_user_b,
       regexp_matches(coalesce(object_name_s, ''),
           '(?i)SensitiveCustomerData|FraudSignals|WireTransfers|SanctionsScreening|'
           || 'CustomerRiskScores|EmployeeAccessProfiles|AccessRequests')
           AS is_sensitive_object_b,
       hour(happened) < 6 OR hour(happened) >= 18 AS is_after_hours_b,
       CASE WHEN json_type(item, 'anomaly_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> 'anomaly_score')::DOUBLE END AS anomaly_score_d,
       texts['behavior_explanation'] AS behavior_explanation_s
FROM typed
