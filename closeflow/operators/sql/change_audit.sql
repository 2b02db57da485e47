-- before and after audit of the matrix close, subs first
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
mx AS (SELECT a.*, CASE WHEN am = 1 THEN 'ELIGIBLE_CLOSE' WHEN am = 0 AND asub > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS eligibility,
  CASE WHEN am = 1 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am = 1 THEN 'CLOSE_MAIN' WHEN am = 0 AND asub > 0 THEN 'INVESTIGATE' ELSE 'NA' END AS action_type FROM a JOIN f ON f.n = a.n),
mr AS (SELECT mx.*, coalesce(eligibility = 'ELIGIBLE_CLOSE' AND acct_type IN (1, 2) AND st = 'ACTIVE', false) AS due FROM mx)
SELECT 'run-1' AS run_id, acct_id, n AS acct_number, acct_type, status AS prev_status, 'CLOSED' AS new_status,
  closed_dt AS prev_closed_dt, TIMESTAMP '2024-01-31 12:00:00' AS new_closed_dt, action_type, eligibility AS reason,
  CASE WHEN acct_type = 2 THEN 1 ELSE 2 END AS step, true AS change_flag
FROM mr WHERE due AND (status IS DISTINCT FROM 'CLOSED' OR closed_dt IS DISTINCT FROM TIMESTAMP '2024-01-31 12:00:00')
ORDER BY acct_number, step, acct_id
