-- The structured feed in the common event schema.
SELECT record_id,
       'AzureSQL' AS source_type,
       time_generated AT TIME ZONE 'UTC' AS event_time,
       coalesce(server_name, '') AS server_name,
       coalesce(database_name, '') AS database_name,
       coalesce(server_principal_name, '') AS user_name,
       coalesce(client_ip, '') AS client_ip,
       coalesce(application_name, '') AS application_name,
       coalesce(action_name, '') AS action_name,
       coalesce(object_name, '') AS object_name,
       coalesce(schema_name, '') AS schema_name,
       coalesce(statement, '') AS statement,
       coalesce(statement, '') AS raw_record,
       succeeded,
       affected_rows
FROM db_audit_log
