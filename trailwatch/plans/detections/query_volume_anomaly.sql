-- Quarter-hours in which a user's queries jump above their baseline.
-- omits: statement, reason, recommended_action
SELECT TIMESTAMP '2025-03-31' + slot * INTERVAL 15 MINUTES AS event_time,
       user_name, queries, baseline, score,
       'Query volume anomaly' AS detection_name,
       'BehaviorAnomaly' AS risk_category,
       trunc(50 + 10 * score)::INTEGER AS anomaly_score
FROM volume_points
WHERE family = 'user_quarters' AND anomaly = 1 AND queries > 20
