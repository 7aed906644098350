-- The values that the workbook's filters offer.
SELECT *
FROM (
    SELECT 'user' AS filter_name, user_name_s AS option_value FROM audit_history
    UNION SELECT 'detection', detection_name_s FROM audit_history WHERE detection_name_s <> 'None'
    UNION SELECT 'database', database_name_s FROM audit_history
)
WHERE option_value <> ''
