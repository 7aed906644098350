-- The policy in force, as rows.
SELECT 'role' AS kind, user_key AS subject, role_name AS setting FROM profiles
UNION SELECT 'hours', user_key, start_hour || '-' || end_hour FROM profiles
UNION SELECT 'privileged', user_key, 'true' FROM profiles WHERE is_privileged
UNION SELECT 'scope', user_key, unnest(allowed) FROM profiles
UNION SELECT 'sensitive', lower(schema_name || '.' || object_name), sensitivity_level
      FROM sensitive_catalog
