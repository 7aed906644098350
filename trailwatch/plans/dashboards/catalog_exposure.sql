-- Thirty days of accesses to each catalogued object.
SELECT catalog_id, entry.object_name, sensitivity_level, business_owner,
       count(record_id) AS accesses,
       count(*) FILTER (is_privileged_user) AS privileged_accesses,
       count(*) FILTER (is_after_hours) AS after_hours_accesses,
       count(DISTINCT lower(user_name)) FILTER (user_name <> '') AS users,
       max(event_time) AS last_seen
FROM sensitive_catalog AS entry
LEFT JOIN (
    SELECT *, object_name || chr(0) || statement AS searched
    FROM enriched_events
    WHERE event_time >= '2025-03-02'
) ON CASE WHEN entry.object_name <> '' AND contains(lower(searched), lower(entry.object_name))
          THEN regexp_matches(searched,
              '(?i)(^|[^a-z0-9])' || regexp_escape(entry.object_name) || '($|[^a-z0-9])') END
GROUP BY ALL
