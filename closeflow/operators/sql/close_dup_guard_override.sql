-- duplicate-guarded set-based close, override on
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
l AS (SELECT a.*, am > 0 AS elig, CASE WHEN (am > 1 OR asub > 1) THEN 'CLOSE_WITH_DUPLICATES' ELSE CASE WHEN am > 0 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am > 0 THEN 'CLOSE_MAIN' WHEN asub > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END END AS action_type, CASE WHEN (am > 1 OR asub > 1) THEN 'Duplicate structure detected – override enabled' ELSE CASE WHEN am > 0 AND asub > 0 THEN 'Main active, sub active' WHEN am > 0 THEN 'Main active, no sub' WHEN asub > 0 THEN 'Main closed, sub active' ELSE 'No eligible close' END END AS reason FROM a JOIN f ON f.n = a.n),
d AS (SELECT *, coalesce(elig AND acct_type IN (1, 2) AND st = 'ACTIVE', false) AS due FROM l),
g AS (SELECT NOT EXISTS (SELECT 1 FROM d WHERE elig AND st = 'ACTIVE' AND NOT due) AS pass)
SELECT d.acct_id, d.n AS acct_number, d.acct_type, d.action_type, d.status AS prev_status,
  CASE WHEN due THEN 'CLOSED' ELSE d.status END AS new_status, d.reason AS eligibility_reason,
  CASE WHEN g.pass THEN NULL ELSE 'Validation failed: active rows remain' END AS fail_reason,
  TIMESTAMP '2024-01-31 12:00:00' AS change_ts, g.pass AND due AS change_flag
FROM d CROSS JOIN g
