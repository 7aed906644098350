-- The structured feed's events with their time of receipt.
SELECT *
FROM structured_events
JOIN (SELECT DISTINCT record_id, received_at AT TIME ZONE 'UTC' AS received FROM db_audit_log)
    USING (record_id)
