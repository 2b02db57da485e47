-- cascade close with the hold list, expected against actual counts
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
p AS (SELECT r.n, f.n IS NOT NULL AS found,
  CASE WHEN f.n IS NULL THEN 'NOT_FOUND' WHEN act = 0 THEN 'ALREADY_CLOSED' WHEN asub > 0 THEN 'CLOSE_SUB_THEN_MAIN'
       WHEN am > 0 THEN 'CLOSE_MAIN_ONLY' ELSE 'UNKNOWN' END AS code,
  CASE WHEN f.n IS NULL THEN 'Account not found' WHEN act = 0 THEN 'Account already closed' WHEN asub > 0 THEN 'Active sub accounts exist'
       WHEN am > 0 THEN 'Only main account active' ELSE 'Unhandled state' END AS descr,
  coalesce(m, 0) AS em, coalesce(s, 0) AS es, coalesce(t, 0) AS et, coalesce(am, 0) AS am, coalesce(asub, 0) AS asub
  FROM r LEFT JOIN f ON f.n = r.n), h AS (SELECT upper(rtrim(acct_number)) AS n,
    count(*) FILTER (WHERE upper(rtrim(fail_on)) = 'SUB') AS sh, count(*) FILTER (WHERE upper(rtrim(fail_on)) = 'MAIN') AS mh
  FROM hold_list WHERE acct_number IS NOT NULL AND upper(rtrim(fail_on)) IN ('SUB', 'MAIN') GROUP BY 1),
i AS (SELECT h.n, p.code, p.am, p.asub,
    coalesce(h.sh > 0 AND p.code = 'CLOSE_SUB_THEN_MAIN', false) AS sub_fires,
    coalesce(h.mh > 0 AND p.code IN ('CLOSE_SUB_THEN_MAIN', 'CLOSE_MAIN_ONLY'), false) AS main_fires
  FROM h LEFT JOIN p ON p.n = h.n),
iso AS (SELECT n AS acct_number,
    CASE WHEN sub_fires OR main_fires OR code IS NULL OR code = 'NOT_FOUND' THEN 'FAIL' ELSE 'NOT_FIRED' END AS result,
    CASE WHEN sub_fires THEN 'SUB' WHEN main_fires THEN 'MAIN' END AS fail_point,
    CASE WHEN sub_fires THEN 60001 WHEN main_fires THEN 60002 END AS error_num,
    CASE WHEN sub_fires OR main_fires THEN am + asub ELSE 0 END AS withdrawn_rows
  FROM i),
j AS (SELECT p.*, iso.fail_point, iso.error_num FROM p LEFT JOIN iso ON iso.acct_number = p.n AND iso.fail_point IS NOT NULL),
k AS (SELECT *, CASE WHEN fail_point IS NOT NULL THEN 'FAIL' WHEN code IN ('CLOSE_SUB_THEN_MAIN', 'CLOSE_MAIN_ONLY') THEN 'SUCCESS' ELSE code END AS result FROM j),
after AS (SELECT a.n, a.acct_type,
    CASE WHEN k.result = 'SUCCESS' AND a.st = 'ACTIVE' AND (a.acct_type = 1 OR (a.acct_type = 2 AND k.code = 'CLOSE_SUB_THEN_MAIN')) THEN 'CLOSED' ELSE a.st END AS st2
  FROM a JOIN k ON k.n = a.n)
SELECT k.n AS acct_number, k.code AS action_code, k.result, k.fail_point, CAST(k.error_num AS INTEGER) AS error_num,
  k.em AS expected_main_cnt, k.es AS expected_sub_cnt, k.et AS expected_total_cnt,
  CASE WHEN k.result = 'SUCCESS' THEN (SELECT count(*) FROM after WHERE after.n = k.n AND acct_type = 1 AND st2 = 'CLOSED') ELSE 0 END AS actual_main_cnt,
  CASE WHEN k.result = 'SUCCESS' THEN (SELECT count(*) FROM after WHERE after.n = k.n AND acct_type = 2 AND st2 = 'CLOSED') ELSE 0 END AS actual_sub_cnt,
  CASE WHEN k.result = 'SUCCESS' THEN (SELECT count(*) FROM after WHERE after.n = k.n AND st2 = 'CLOSED') ELSE 0 END AS actual_total_cnt
FROM k
