-- family reason and per-row step over the whole master
WITH a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
ra AS (SELECT a.acct_id, a.n, a.acct_type, a.status, a.st, a.closed_dt,
  CASE WHEN am = 1 AND s = 0 THEN 'MAIN_ACTIVE_NO_SUB' WHEN am = 1 AND asub = 0 THEN 'MAIN_ACTIVE_SUB_CLOSED'
       WHEN am = 1 THEN 'MAIN_ACTIVE_SUB_ACTIVE' WHEN am = 0 AND asub > 0 THEN 'NO_MAIN_SUB_ACTIVE'
       WHEN am = 0 AND asub = 0 THEN 'MAIN_CLOSED_SUB_CLOSED' ELSE 'INVESTIGATE' END AS reason,
  CASE WHEN am = 1 AND a.acct_type = 1 THEN 'CLOSE_MAIN'
       WHEN am = 1 AND a.acct_type = 2 AND a.st = 'ACTIVE' THEN 'CLOSE_SUB'
       WHEN am = 0 AND asub = 0 THEN 'SKIP' ELSE 'INVESTIGATE' END AS action
  FROM a JOIN f ON f.n = a.n)
SELECT acct_id, n AS acct_number, acct_type, status, reason AS eligibility_reason, action AS action_type FROM ra
