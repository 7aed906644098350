-- The events per term and day, and for three watched terms their users.
SELECT term, event_date, count(*) AS events,
       if(term IN ('truncate', 'wiretransfers', 'breakglass'), count(DISTINCT user_name), NULL)
           AS found_users
FROM (
    SELECT unnest(list_distinct([
               lower(run)
               FOR run IN regexp_extract_all(object_name || ' ' || statement, '[A-Za-z0-9]+')
           ])) AS term,
           event_time::DATE AS event_date, user_name
    FROM audit_events
)
GROUP BY term, event_date
