-- the matrix close audit as the text an exported CSV holds
SELECT run_id, acct_number, CAST(acct_id AS VARCHAR) AS acct_id, CAST(acct_type AS VARCHAR) AS acct_type, prev_status,
  new_status, CASE WHEN prev_closed_dt IS NULL THEN NULL WHEN microsecond(prev_closed_dt) % 1000000 = 0 THEN strftime(prev_closed_dt, '%Y-%m-%d %H:%M:%S') ELSE strftime(prev_closed_dt, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(prev_closed_dt) % 1000000 AS VARCHAR), 6, '0') END AS prev_closed_dt, CASE WHEN new_closed_dt IS NULL THEN NULL WHEN microsecond(new_closed_dt) % 1000000 = 0 THEN strftime(new_closed_dt, '%Y-%m-%d %H:%M:%S') ELSE strftime(new_closed_dt, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(new_closed_dt) % 1000000 AS VARCHAR), 6, '0') END AS new_closed_dt, eligibility, action_type,
  status_flag, status_details
FROM (WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
mx AS (SELECT a.*, CASE WHEN am = 1 THEN 'ELIGIBLE_CLOSE' WHEN am = 0 AND asub > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS eligibility,
  CASE WHEN am = 1 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am = 1 THEN 'CLOSE_MAIN' WHEN am = 0 AND asub > 0 THEN 'INVESTIGATE' ELSE 'NA' END AS action_type FROM a JOIN f ON f.n = a.n),
mr AS (SELECT mx.*, coalesce(eligibility = 'ELIGIBLE_CLOSE' AND acct_type IN (1, 2) AND st = 'ACTIVE', false) AS due FROM mx)
SELECT 'run-1' AS run_id, n AS acct_number, acct_id, acct_type, status AS prev_status,
  CASE WHEN due THEN 'CLOSED' ELSE status END AS new_status, closed_dt AS prev_closed_dt,
  CASE WHEN due THEN TIMESTAMP '2024-01-31 12:00:00' ELSE closed_dt END AS new_closed_dt, eligibility, action_type,
  CASE WHEN eligibility = 'ELIGIBLE_CLOSE' THEN 'SUCCESS' ELSE 'FAIL' END AS status_flag, action_type AS status_details
FROM mr
UNION ALL
SELECT 'run-1', r.n, NULL::BIGINT, NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP,
  'SKIP', 'NA', 'FAIL', 'Account not found in system' FROM r WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE upper(rtrim(x.acct_number)) = r.n)) m
