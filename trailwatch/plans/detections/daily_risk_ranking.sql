-- Each day's five riskiest users and objects.
WITH mentions AS (
    SELECT event_time, 'user' AS entity_type, user_name AS entity, anomaly_score FROM all_findings
    UNION ALL
    SELECT event_time, 'object', object_name, anomaly_score
    FROM all_findings
    WHERE detector <> 'object_enumeration'
), totals AS (
    SELECT event_time::DATE AS event_date, entity_type, entity,
           max(anomaly_score) AS top_score, count(*) AS findings
    FROM mentions
    WHERE entity <> ''
    GROUP BY ALL
)
SELECT event_date, entity_type,
       row_number() OVER (PARTITION BY event_date, entity_type
                          ORDER BY top_score DESC, findings DESC, entity)::INTEGER AS risk_rank,
       entity, top_score, findings
FROM totals
QUALIFY risk_rank <= 5
