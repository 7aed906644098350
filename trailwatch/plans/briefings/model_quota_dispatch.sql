-- Every prompt's place in the queue and its minute, found by taking the prompts one by one.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT user_name, kind, top_score, total_rows,
           row_number() OVER (ORDER BY top_score DESC, user_name, kind) AS queue_position,
           (if(kind = 'narrative', 700, 900) + (least(size, 24000) + 3) // 4)::INTEGER AS tokens
    FROM (
        SELECT user_name, max(anomaly_score) AS top_score, count(*) AS total_rows,
               sum(length(user_name || database_name || object_name || client_ip || statement))
                   AS size,
               unnest(['anomaly', 'daily_summary', 'narrative', 'case_summary']) AS kind
        FROM evidence_candidates
        GROUP BY user_name
    )
), sent (place, send_minute, spent) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0
    UNION ALL
    SELECT queue_position, send_minute + (spent + tokens > 10000)::INTEGER,
           if(spent + tokens > 10000, tokens, spent + tokens)
    FROM sent JOIN queue ON queue_position = place + 1
)
SELECT user_name, kind, top_score, queue_position, tokens, send_minute,
       concat_ws(':', kind, user_name, total_rows) AS answer
FROM queue JOIN sent ON place = queue_position
