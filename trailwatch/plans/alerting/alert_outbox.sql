-- One message per alert and address.
SELECT alerts.*, lower(trim(email_address, ' ')) AS address, route_id, receiver_name
FROM scheduled_alerts AS alerts
JOIN alert_routes AS routes ON coalesce(routes.rule_name, alerts.rule_name) = alerts.rule_name
WHERE enabled AND address <> ''
QUALIFY route_id = min(route_id) OVER (
    PARTITION BY alerts.rule_name, user_name, window_start, address)
