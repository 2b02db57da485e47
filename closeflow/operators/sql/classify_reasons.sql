-- reason codes for every master family and every requested number
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
k AS (SELECT coalesce(f.n, r.n) AS n, r.n IS NOT NULL AS req, f.n IS NOT NULL AS inm, f.m, f.s, f.am, f.asub, f.act
      FROM f FULL OUTER JOIN r ON f.n = r.n),
x AS (SELECT *, CASE
    WHEN req AND inm AND am = 1 AND s = 0 THEN 'MAIN_ACTIVE_NO_SUB'
    WHEN req AND inm AND am = 1 AND asub = 0 THEN 'MAIN_ACTIVE_SUB_CLOSED'
    WHEN req AND inm AND am = 1 THEN 'MAIN_ACTIVE_SUB_ACTIVE'
    WHEN req AND inm AND am = 0 AND asub > 0 AND m = 0 THEN 'NO_MAIN_SUB_ACTIVE'
    WHEN req AND inm AND am = 0 AND asub > 0 THEN 'MAIN_CLOSED_SUB_ACTIVE'
    WHEN req AND NOT inm THEN 'NOT_FOUND_IN_SYSTEM'
    WHEN NOT req THEN 'NOT_IN_STAGE'
    WHEN am = 0 AND asub = 0 THEN 'MAIN_CLOSED_SUB_CLOSED'
    ELSE 'NO_ACCOUNTS_FOUND' END AS reason FROM k),
y AS (SELECT *,
    CASE WHEN reason LIKE 'MAIN_ACTIVE%' THEN 'ELIGIBLE_CLOSE'
         WHEN reason IN ('MAIN_CLOSED_SUB_ACTIVE', 'NO_MAIN_SUB_ACTIVE') THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS elig,
    CASE WHEN reason = 'MAIN_ACTIVE_SUB_ACTIVE' THEN 'CLOSE_SUB_AND_MAIN' WHEN reason LIKE 'MAIN_ACTIVE%' THEN 'CLOSE_MAIN'
         WHEN reason IN ('MAIN_CLOSED_SUB_ACTIVE', 'NO_MAIN_SUB_ACTIVE') THEN 'INVESTIGATE' ELSE 'NA' END AS act_type
  FROM x)
SELECT y.n AS acct_number, a.acct_id, a.acct_type, a.status AS prev_status, y.reason AS eligibility_reason,
  y.elig AS eligibility, y.act_type AS action_type
FROM y LEFT JOIN a ON a.n = y.n
