-- The host log's audit records, parsed.
WITH records AS (
    SELECT *,
           regexp_extract(rendered_description,
               '(?s)(?:^|\s)statement:(.*?)(?:\s+additional_information|$)', 1) AS statement,
           regexp_replace(rendered_description,
               '(?s)((?:^|\s)statement:).*?(\s+additional_information|$)', '\1\2') AS rest
    FROM host_event_log
    WHERE regexp_matches(rendered_description,
              '(?i)(^|[^a-z0-9])(server_principal_name|action_id|statement)($|[^a-z0-9])')
      AND (source ILIKE 'mssql%'
           OR regexp_matches(rendered_description, '(?i)(^|[^a-z0-9])audit($|[^a-z0-9])'))
), fields AS (
    SELECT *,
           regexp_extract(rest, '(?:^|\s)action_id:(\w*)', 1) AS code,
           regexp_extract(rest, '(?:^|\s)application_name:([\w\s.-]*:?)', 1) AS application
    FROM records
)
SELECT record_id,
       'SqlServerVM' AS source_type,
       time_generated AT TIME ZONE 'UTC' AS event_time,
       coalesce(computer, '') AS server_name,
       regexp_extract(rest, '(?:^|\s)database_name:([\w-]*)', 1) AS database_name,
       regexp_extract(rest, '(?:^|\s)server_principal_name:([\w@.\\-]*)', 1) AS user_name,
       regexp_extract(rest, '(?:^|\s)client_ip:([0-9.]*)', 1) AS client_ip,
       regexp_replace(regexp_replace(application, '(\s\w+)?:$', ''), '^\s+|\s+$', '', 'g')
           AS application_name,
       coalesce(action_name, code) AS action_name,
       regexp_extract(rest, '(?:^|\s)object_name:([\w.-]*)', 1) AS object_name,
       regexp_extract(rest, '(?:^|\s)schema_name:(\w*)', 1) AS schema_name,
       statement,
       rendered_description AS raw_record
FROM fields
LEFT JOIN action_codes ON action_code = code
