-- nine-scenario matrix per requested family, plus missing numbers
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n)
SELECT a.n AS acct_number, a.acct_id, a.acct_type, a.status, CASE WHEN am = 1 THEN 'ELIGIBLE_CLOSE' WHEN am = 0 AND asub > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS eligibility,
  CASE WHEN am = 1 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am = 1 THEN 'CLOSE_MAIN' WHEN am = 0 AND asub > 0 THEN 'INVESTIGATE' ELSE 'NA' END AS action_type
FROM a JOIN f ON f.n = a.n
UNION ALL
SELECT r.n, NULL::BIGINT, NULL::INTEGER, NULL::VARCHAR, 'SKIP', 'NA' FROM r WHERE NOT EXISTS (SELECT 1 FROM accounts x WHERE upper(rtrim(x.acct_number)) = r.n)
