-- error records for held families and a failed run gate
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n), p AS (SELECT r.n,
  CASE WHEN f.n IS NULL THEN 'NOT_FOUND' WHEN act = 0 THEN 'ALREADY_CLOSED' WHEN asub > 0 THEN 'CLOSE_SUB_THEN_MAIN'
       WHEN am > 0 THEN 'CLOSE_MAIN_ONLY' ELSE 'UNKNOWN' END AS code,
  coalesce(am, 0) AS am, coalesce(asub, 0) AS asub
  FROM r LEFT JOIN f ON f.n = r.n), h AS (SELECT upper(rtrim(acct_number)) AS n,
    count(*) FILTER (WHERE upper(rtrim(fail_on)) = 'SUB') AS sh, count(*) FILTER (WHERE upper(rtrim(fail_on)) = 'MAIN') AS mh
  FROM hold_list WHERE acct_number IS NOT NULL AND upper(rtrim(fail_on)) IN ('SUB', 'MAIN') GROUP BY 1),
i AS (SELECT h.n,
    coalesce(h.sh > 0 AND p.code = 'CLOSE_SUB_THEN_MAIN', false) AS sub_fires,
    coalesce(h.mh > 0 AND p.code IN ('CLOSE_SUB_THEN_MAIN', 'CLOSE_MAIN_ONLY'), false) AS main_fires
  FROM h LEFT JOIN p ON p.n = h.n),
g AS (SELECT NOT EXISTS (SELECT 1 FROM a JOIN f ON f.n = a.n
        WHERE a.n IN (SELECT n FROM r) AND f.am > 0 AND a.st = 'ACTIVE' AND NOT coalesce(a.acct_type IN (1, 2), false)) AS pass)
SELECT n AS acct_number, 'FAIL' AS result, CAST(CASE WHEN sub_fires THEN 60001 ELSE 60002 END AS INTEGER) AS error_num,
  'Business failure while closing account ' || n || ': ' ||
    CASE WHEN sub_fires THEN 'Forced SUB failure for testing' ELSE 'Forced MAIN failure for testing' END AS error_msg,
  TIMESTAMP '2024-01-31 12:00:00' AS error_ts
FROM i WHERE sub_fires OR main_fires
UNION ALL
SELECT NULL, 'FAIL_SQL', NULL, 'Run rolled back: validation failed, active rows remain', TIMESTAMP '2024-01-31 12:00:00' FROM g WHERE NOT pass
