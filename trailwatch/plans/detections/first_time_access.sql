-- Two days of the history's accesses to customer data that 90 days before do not hold.
WITH watched AS (
    SELECT *
    FROM labelled_history
    WHERE regexp_matches(object_name, '(?i)(^|[^a-z0-9])SensitiveCustomerData($|[^a-z0-9])')
)
SELECT record_id, event_time, user_name, object_name, statement
FROM watched
ANTI JOIN (
    SELECT user_name, object_name
    FROM watched
    WHERE event_time BETWEEN '2025-01-01' AND '2025-03-30'
) USING (user_name, object_name)
WHERE event_time > '2025-03-30' AND event_time <= '2025-04-01'
