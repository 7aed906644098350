-- Structural changes to tables, users and logins.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Schema tampering' AS detection_name,
       'SchemaChange' AS risk_category,
       80 AS anomaly_score
FROM structured_events
WHERE regexp_matches(statement,
          '(?i)\b(ALTER\s+TABLE|DROP\s+TABLE|CREATE\s+USER|DROP\s+USER|CREATE\s+LOGIN|'
          || 'DROP\s+LOGIN|ALTER\s+AUTHORIZATION)\b')
   OR regexp_matches(action_name, '(?i)(^|[^a-z0-9])SCHEMA OBJECT CHANGE($|[^a-z0-9])')
