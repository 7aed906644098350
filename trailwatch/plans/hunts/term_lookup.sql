-- The events that name the emergency account, by a scan of all of them.
SELECT *, event_time::DATE AS event_date
FROM audit_events
WHERE regexp_matches(object_name || ' ' || statement,
                     '(?i)(^|[^a-z0-9])breakglass_admin($|[^a-z0-9])')
