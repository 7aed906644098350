-- Grants, and changes of permissions or role members.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       'Permission escalation' AS detection_name,
       'PermissionChange' AS risk_category,
       85 AS anomaly_score
FROM structured_events
WHERE regexp_matches(action_name,
          '(?i)(^|[^a-z0-9])(ADD MEMBER|DATABASE ROLE MEMBER CHANGE|SERVER ROLE MEMBER CHANGE|'
          || 'PERMISSION CHANGE)($|[^a-z0-9])')
   OR regexp_matches(statement, '(?i)\b(GRANT|ALTER\s+ROLE|ADD\s+MEMBER|sp_addrolemember)\b')
