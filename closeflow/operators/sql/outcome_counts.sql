-- distinct audit rows by action, by new status and by both
WITH d AS (SELECT DISTINCT * FROM change_log)
SELECT 'action' AS group_kind, action_type, NULL::VARCHAR AS new_status, count(*) AS row_count FROM d GROUP BY action_type
UNION ALL
SELECT 'status', NULL::VARCHAR, new_status, count(*) FROM d GROUP BY new_status
UNION ALL
SELECT 'both', action_type, new_status, count(*) FROM d GROUP BY action_type, new_status
