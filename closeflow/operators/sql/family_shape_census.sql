-- requested families counted by shape
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
k AS (SELECT r.n, f.t, CASE
    WHEN f.n IS NULL THEN 'NOT_IN_MASTER'
    WHEN am >= 2 THEN 'MULTI_ACTIVE_MAIN'
    WHEN am = 1 AND s = 0 THEN 'MAIN_ONLY'
    WHEN am = 1 AND asub = 0 AND s = 1 THEN 'MAIN_ONE_CLOSED_SUB'
    WHEN am = 1 AND asub = 0 THEN 'MAIN_CLOSED_SUBS'
    WHEN am = 1 AND asub = 1 THEN 'MAIN_ONE_ACTIVE_SUB'
    WHEN am = 1 THEN 'MAIN_ACTIVE_SUBS'
    WHEN asub >= 1 AND m = 0 THEN 'NO_MAIN_SUB_ACTIVE'
    WHEN asub >= 1 THEN 'MAIN_CLOSED_SUB_ACTIVE'
    ELSE 'NOTHING_ACTIVE' END AS shape
  FROM r LEFT JOIN f ON f.n = r.n)
SELECT shape, count(*) AS families, CAST(coalesce(sum(t), 0) AS BIGINT) AS master_rows FROM k GROUP BY shape
