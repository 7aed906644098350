-- How the events are stored changes nothing in the unified table.
SELECT * FROM unified_audit
