-- Each recorded reply, graded against the anomaly that it explains.
WITH replies AS (
    SELECT DISTINCT reply_id, (replied_at AT TIME ZONE 'UTC')::DATE AS run_date, record_id,
           detection_name, coalesce(reply, '') AS reply,
           [user_name, strftime(event_time, '%Y-%m-%dT%H:%M:%SZ'), database_name, object_name,
            statement, client_ip, risk_category, detection_name] AS truths
    FROM model_replies JOIN labelled_history USING (record_id)
    WHERE detection_name NOT IN ('', 'None')
), facts AS (
    SELECT reply_id, unnest(range(8)) AS place,
           unnest(['UserName', 'EventTime', 'DatabaseName', 'ObjectName', 'Statement', 'ClientIp',
                   'RiskCategory', 'DetectionName']) AS field,
           trim(regexp_replace(unnest(truths), '[ \t-\r]+', ' ', 'g'), ' ') AS truth
    FROM replies
), tidied AS (
    SELECT reply_id,
           trim(regexp_replace(unnest(split(reply, chr(10))), '[ \t-\r]+', ' ', 'g'), ' ') AS line
    FROM replies
), cited AS (
    SELECT reply_id, split_part(line, '=', 1) AS field, trim(line[len(field) + 2:], ' ') AS claim
    FROM tidied
    WHERE claim <> ''
), checked AS (
    SELECT reply_id, place, field, count(claim) AS claims,
           bool_or(if(field = 'Statement', NOT contains(truth, claim), truth <> claim)) AS is_wrong,
           count(claim) = 0 AND truth <> '' AS is_missing
    FROM facts LEFT JOIN cited USING (reply_id, field)
    GROUP BY reply_id, place, field, truth
)
SELECT reply_id, run_date, record_id, detection_name,
       sum(claims)::INTEGER AS citations,
       coalesce(list(field ORDER BY place) FILTER (is_wrong), []) AS wrong_fields,
       coalesce(list(field ORDER BY place) FILTER (is_missing), []) AS missing_fields,
       CASE WHEN regexp_full_match(reply, '[ \t-\r]*') THEN 'failed'
            WHEN bool_or(is_wrong) THEN 'invented'
            WHEN bool_or(is_missing) THEN 'incomplete'
            ELSE 'grounded' END AS grade
FROM replies JOIN checked USING (reply_id)
GROUP BY reply_id, run_date, record_id, detection_name, reply
