-- The structured feed's events with the user's profile, if there is one.
SELECT * FROM structured_events LEFT JOIN profiles ON user_key = lower(user_name)
