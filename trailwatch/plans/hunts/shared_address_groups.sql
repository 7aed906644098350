-- The groups of accounts that shared addresses connect.
WITH RECURSIVE visits AS (
    SELECT DISTINCT client_ip, lower(user_name) AS account
    FROM structured_events
    WHERE succeeded AND user_name <> '' AND client_ip <> ''
    QUALIFY count(DISTINCT lower(user_name)) OVER (PARTITION BY client_ip) BETWEEN 2 AND 10
), reachable AS (
    SELECT DISTINCT account AS origin, account FROM visits
    UNION
    SELECT origin, other.account
    FROM reachable JOIN visits USING (account) JOIN visits AS other USING (client_ip)
)
SELECT origin AS user_name, min(account) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY origin
