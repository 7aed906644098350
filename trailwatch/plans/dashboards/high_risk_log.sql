-- Permission changes, schema changes and deletes on financial tables.
SELECT record_id, event_time, source_type, user_name, database_name, object_name, action_name,
       statement
FROM enriched_events
WHERE risk_category IN ('PermissionChange', 'SchemaChange')
   OR (regexp_matches(statement, '(?i)\bDELETE\b')
       AND regexp_matches(object_name,
               '(?i)(^|[^a-z0-9])(WireTransfers|Transactions|PaymentInstructions)($|[^a-z0-9])'))
