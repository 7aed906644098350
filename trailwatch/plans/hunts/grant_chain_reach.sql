-- Everyone at the end of a chain of ever later grants from the emergency account.
WITH RECURSIVE worded AS (
    SELECT lower(user_name) AS giver, event_time, regexp_extract_all(lower(statement), '\S+') AS w
    FROM structured_events
    WHERE succeeded
), given AS (
    SELECT giver, event_time,
           regexp_replace(CASE
               WHEN w[1] = 'grant' THEN w[list_position(w, 'to') + 1]
               WHEN w[:2] = ['alter', 'role'] THEN
                   [w[i + 2] FOR i IN range(1, len(w)) IF w[i] = 'add' AND w[i + 1] = 'member'][1]
           END, '[\[\];]', '', 'g') AS taker
    FROM worded
    WHERE taker <> '' AND giver <> ''
), chains AS (
    SELECT taker, event_time, 1 AS hops FROM given WHERE giver = 'breakglass_admin'
    UNION
    SELECT given.taker, given.event_time, hops + 1
    FROM chains JOIN given ON given.giver = chains.taker AND given.event_time > chains.event_time
)
SELECT taker AS user_name, min(event_time) AS reached_at, min(hops) AS hops
FROM chains
WHERE taker <> 'breakglass_admin'
GROUP BY taker
