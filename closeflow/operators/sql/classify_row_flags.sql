-- preprocess flags per requested row
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
ty AS (SELECT n, acct_type, count(*) AS c FROM a WHERE acct_type IS NOT NULL GROUP BY n, acct_type),
fl AS (SELECT a.acct_id, a.n, a.acct_type, a.status, coalesce(ty.c, 0) > 1 AS dup,
    coalesce(NOT coalesce(ty.c, 0) > 1 AND a.acct_type = 2 AND a.st = 'ACTIVE' AND f.m > 0, false) AS sub_ok,
    coalesce(NOT coalesce(ty.c, 0) > 1 AND a.acct_type = 1 AND a.st = 'ACTIVE', false) AS main_ok
  FROM a JOIN f ON f.n = a.n LEFT JOIN ty ON ty.n = a.n AND ty.acct_type = a.acct_type)
SELECT acct_id, n AS acct_number, acct_type, status, CASE WHEN dup THEN 'Duplicate account' END AS eligible_reason,
  sub_ok AS eligible_sub_to_close, main_ok AS eligible_main_to_close, sub_ok OR main_ok AS eligible_to_close
FROM fl
