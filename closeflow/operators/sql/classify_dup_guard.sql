-- duplicate-guarded set-based labels, override off
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n)
SELECT a.acct_id, a.n AS acct_number, a.acct_type, a.status, (am > 1 OR asub > 1) AS has_duplicates,
  CASE WHEN (am > 1 OR asub > 1) THEN false ELSE am > 0 END AS eligible_close,
  CASE WHEN (am > 1 OR asub > 1) THEN 'DO_NOT_CLOSE' ELSE CASE WHEN am > 0 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am > 0 THEN 'CLOSE_MAIN' WHEN asub > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END END AS action_type,
  CASE WHEN (am > 1 OR asub > 1) THEN 'Duplicate structure detected – override disabled' ELSE CASE WHEN am > 0 AND asub > 0 THEN 'Main active, sub active' WHEN am > 0 THEN 'Main active, no sub' WHEN asub > 0 THEN 'Main closed, sub active' ELSE 'No eligible close' END END AS eligibility_reason,
  false AS override
FROM a JOIN f ON f.n = a.n
