-- Chains of a user's alerts whose windows overlap or touch.
WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER in_time, true) AS opens_case
    FROM scheduled_alerts
    WINDOW in_time AS (PARTITION BY user_name ORDER BY window_start)
), numbered AS (
    SELECT *, count_if(opens_case) OVER (PARTITION BY user_name ORDER BY window_start) AS case_no
    FROM marked
)
SELECT user_name,
       min(window_start) AS case_start,
       max(window_end) AS case_end,
       count(*) AS alerts,
       min(severity) AS top_severity,
       list_sort(list(DISTINCT rule_name)) AS rule_names
FROM numbered
GROUP BY user_name, case_no
