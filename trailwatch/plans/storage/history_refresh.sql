-- The rows per day before and after a refresh.
SELECT event_date,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after,
       count(*) FILTER (is_sensitive_object_b) AS sensitive_added,
       count(*) FILTER (is_after_hours_b) AS after_hours_added
FROM (
    SELECT event_time::DATE AS event_date, false AS is_new FROM history_rows
    UNION ALL BY NAME
    SELECT event_time_t::DATE AS event_date, true AS is_new, is_sensitive_object_b, is_after_hours_b
    FROM uploaded_records
    WHERE load_kind = 'refresh'
)
GROUP BY event_date
