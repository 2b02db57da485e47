-- per family row counts by type and status
WITH a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL)
SELECT n AS acct_number,
  count(*) FILTER (WHERE acct_type = 1) > 0 AS main_exists,
  count(*) FILTER (WHERE acct_type = 2) > 0 AS sub_exists,
  count(*) AS total_rows,
  count(*) FILTER (WHERE acct_type = 1) AS main_rows,
  count(*) FILTER (WHERE acct_type = 2) AS sub_rows,
  count(*) FILTER (WHERE st = 'ACTIVE') AS active_rows,
  count(*) FILTER (WHERE st = 'CLOSED') AS closed_rows,
  count(*) FILTER (WHERE st IS DISTINCT FROM 'ACTIVE') AS inactive_rows,
  count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS main_active,
  count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS main_closed,
  count(*) FILTER (WHERE acct_type = 1 AND st IS DISTINCT FROM 'ACTIVE') AS main_inactive,
  count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS sub_active,
  count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sub_closed,
  count(*) FILTER (WHERE acct_type = 2 AND st IS DISTINCT FROM 'ACTIVE') AS sub_inactive
FROM a GROUP BY n
