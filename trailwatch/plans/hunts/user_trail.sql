-- All that the emergency account did.
SELECT * FROM audit_events WHERE user_name = 'breakglass_admin'
