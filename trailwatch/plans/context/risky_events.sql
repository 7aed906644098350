-- The last day's emergency activity, customer-table accesses, deletes and grants.
SELECT *,
       lower(user_name) = 'breakglass_admin' AS is_break_glass,
       regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
           AS is_customer_data
FROM structured_events
WHERE event_time > '2025-03-31' AND event_time <= '2025-04-01'
  AND (is_break_glass OR is_customer_data
       OR regexp_matches(statement, '(?i)\b(DELETE|GRANT|ALTER\s+ROLE|ADD\s+MEMBER)\b'))
