-- requested and master numbers matched in both directions
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n)
SELECT coalesce(f.n, r.n) AS acct_number, r.n IS NOT NULL AS exists_in_stage, f.n IS NOT NULL AS exists_in_tmp,
  coalesce(f.m, 0) AS main_exists, coalesce(f.s, 0) AS sub_exists, coalesce(f.t, 0) AS total_per_acct,
  coalesce(f.act, 0) AS total_active, coalesce(f.clo, 0) AS total_closed, coalesce(f.am, 0) AS main_active,
  coalesce(f.asub, 0) AS sub_active
FROM f FULL OUTER JOIN r ON f.n = r.n
