-- active-only close with the per-row audit
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL),
a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt FROM accounts
      WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r) AND upper(rtrim(status)) = 'ACTIVE'),
f AS (SELECT n, count(*) FILTER (WHERE acct_type = 1) AS am, count(*) FILTER (WHERE acct_type = 2) AS asub FROM a GROUP BY n)
SELECT 'run-1' AS run_id, a.n AS acct_number, a.acct_id, a.acct_type, a.status AS prev_status,
  CASE WHEN am = 1 AND a.acct_type IN (1, 2) THEN 'CLOSED' ELSE a.status END AS new_status,
  a.closed_dt AS prev_closed_dt,
  CASE WHEN am = 1 AND a.acct_type IN (1, 2) THEN TIMESTAMP '2024-01-31 12:00:00' ELSE a.closed_dt END AS new_closed_dt,
  CASE WHEN am = 1 THEN 'ELIGIBLE_CLOSE' ELSE 'SKIP' END AS eligibility,
  CASE WHEN am = 1 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am = 1 THEN 'CLOSE_MAIN' ELSE 'NA' END AS action_type,
  CASE WHEN am = 1 THEN 'SUCCESS' ELSE 'FAIL' END AS status_flag
FROM a JOIN f ON f.n = a.n
