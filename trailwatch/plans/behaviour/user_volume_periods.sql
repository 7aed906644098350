-- The rhythm of each user's daily queries.
SELECT user_name, sum(queries)::BIGINT AS total_queries, period, strength
FROM volume_points
WHERE family = 'user_days'
GROUP BY ALL
