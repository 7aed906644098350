-- The outcome of asking the unreliable stand-in about every bundle.
-- omits: system_prompt, user_prompt, error_text
SELECT user_name, kind,
       if(kind = 'narrative', 700, 900) AS max_tokens,
       if(total_rows % 7 = 0 OR total_rows % 3 = 0, 2, 1) AS attempts,
       if(total_rows % 7 = 0, NULL, concat_ws(':', kind, user_name, total_rows)) AS answer
FROM (
    SELECT *, unnest(['anomaly', 'daily_summary', 'narrative', 'case_summary']) AS kind
    FROM evidence_bundles
)
