-- close requested families made of exactly one row
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n)
SELECT 'run-1' AS run_id, a.acct_id, a.n AS acct_number, a.acct_type, a.status AS prev_status, 'CLOSED' AS new_status,
  a.closed_dt AS prev_closed_dt, TIMESTAMP '2024-01-31 12:00:00' AS new_closed_dt,
  CASE WHEN a.acct_type = 2 THEN 'SUB_CLOSE' ELSE 'MAIN_CLOSE' END AS action_type
FROM a JOIN f ON f.n = a.n WHERE f.t = 1 AND a.acct_type IN (1, 2) AND a.st = 'ACTIVE'
