-- The 50 users with the highest investigation priority.
SELECT user_name, investigation_priority, identity_activities AS activities
FROM identity_week
ORDER BY investigation_priority DESC NULLS LAST, user_name
LIMIT 50
