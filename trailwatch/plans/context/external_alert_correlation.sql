-- Risky users, and the other tools' alerts that name them.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(entities) THEN json_extract(entities, '$[*]') END AS items
    FROM external_alert_feed
), named AS (
    SELECT *, unnest(items) AS item
    FROM parsed
    WHERE len([1 FOR each IN items IF json_type(each) <> 'OBJECT']) = 0
)
SELECT DISTINCT user_name, alert_id, sql_events, last_seen, alert_time, alert_name, alert_severity
FROM identity_context JOIN named ON lower(user_name) = lower(item ->> 'name')
WHERE (item ->> 'type') = 'account' AND user_name <> ''
