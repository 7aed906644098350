-- The six flags of every event.
SELECT record_id, source_type, event_time, user_name, object_name, is_privileged_user,
       is_sensitive_object, is_after_hours, is_new_object_for_user, is_outside_expected_role,
       is_high_risk_statement
FROM enriched_events
