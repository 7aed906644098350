-- Deletes on the tables that record money movement.
SELECT record_id, event_time, user_name, database_name, object_name, statement
FROM structured_events
WHERE regexp_matches(statement, '(?i)\bDELETE\b')
  AND regexp_matches(object_name || ' ' || statement,
          '(?i)(^|[^a-z0-9])(Transactions|PaymentInstructions|WireTransfers)($|[^a-z0-9])')
