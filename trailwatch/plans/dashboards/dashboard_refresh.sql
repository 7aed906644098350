-- The dashboard's ten count panels.
SELECT panel, bucket_start, source_type, user_name, object_name, is_privileged_user, day_of_week,
       hour_of_day, events
FROM (
    SELECT 'timeline' AS panel, time_bucket(INTERVAL 15 MINUTES, event_time) AS bucket_start,
           count(*) AS events
    FROM enriched_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sources' AS panel, source_type, count(*) AS events FROM enriched_events GROUP BY ALL
    UNION ALL BY NAME
    (SELECT 'top_users' AS panel, user_name, count(*) AS events
     FROM enriched_events WHERE user_name <> ''
     GROUP BY ALL ORDER BY events DESC, user_name LIMIT 20)
    UNION ALL BY NAME
    (SELECT 'top_privileged' AS panel, user_name, count(*) AS events
     FROM enriched_events WHERE is_privileged_user
     GROUP BY ALL ORDER BY events DESC, user_name LIMIT 10)
    UNION ALL BY NAME
    (SELECT 'top_objects' AS panel, object_name, count(*) AS events
     FROM enriched_events WHERE object_name <> ''
     GROUP BY ALL ORDER BY events DESC, object_name LIMIT 20)
    UNION ALL BY NAME
    SELECT 'sensitive_access' AS panel, user_name, object_name, count(*) AS events
    FROM enriched_events WHERE is_sensitive_object GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'failed_logins' AS panel, user_name,
           time_bucket(INTERVAL 5 MINUTES, event_time) AS bucket_start, count(*) AS events
    FROM enriched_events
    WHERE risk_category = 'Authentication'
      AND regexp_matches(action_name || ' ' || statement, '(?i)(^|[^a-z0-9])FAILED($|[^a-z0-9])')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'after_hours' AS panel, user_name, is_privileged_user, count(*) AS events
    FROM enriched_events WHERE is_after_hours GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'heatmap' AS panel, dayofweek(event_time)::INTEGER AS day_of_week,
           hour(event_time)::INTEGER AS hour_of_day, count(*) AS events
    FROM enriched_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'privileged_timeline' AS panel, user_name,
           time_bucket(INTERVAL 15 MINUTES, event_time) AS bucket_start, count(*) AS events
    FROM enriched_events WHERE is_privileged_user GROUP BY ALL
)
