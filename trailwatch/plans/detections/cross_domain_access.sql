-- Events that have a term forbidden to the user's role, once per term.
-- omits: reason, recommended_action
SELECT record_id, event_time, user_name, database_name, object_name, statement,
       term_id, label,
       'Cross-domain access anomaly' AS detection_name,
       'SegregationOfDuties' AS risk_category,
       72 AS anomaly_score
FROM profiled_events
JOIN (
    SELECT *, '(?i)(^|[^a-z0-9])' || regexp_escape(forbidden_term) || '($|[^a-z0-9])' AS pattern
    FROM forbidden_terms
    WHERE forbidden_term <> ''
) USING (role_name)
WHERE regexp_matches(object_name, pattern) OR regexp_matches(statement, pattern)
