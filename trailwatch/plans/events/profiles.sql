-- Each user's current profile. Its schemas are null unless it restricts them.
WITH latest AS (
    SELECT *,
           list_sort(list_distinct(
               [trim(s, ' ') FOR s IN string_split(lower(expected_schemas), ',')
                IF trim(s, ' ') <> ''])) AS listed
    FROM access_profiles
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY lower(user_name))
)
SELECT lower(user_name) AS user_key,
       user_name AS profile_name,
       role_name,
       is_privileged,
       normal_working_hours_start::INTEGER AS start_hour,
       normal_working_hours_end::INTEGER AS end_hour,
       CASE WHEN len(listed) > 0 AND NOT list_contains(listed, 'all') THEN listed END AS allowed,
       '(?i)(^|[^a-z0-9])(' || array_to_string([regexp_escape(s) FOR s IN allowed], '|')
           || ')($|[^a-z0-9])' AS allowed_pattern
FROM latest
