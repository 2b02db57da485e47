-- one staged action per requested number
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
  FROM r LEFT JOIN f ON f.n = r.n)
SELECT n AS acct_number, code AS action_code, descr AS action_desc, em AS expected_main_cnt, es AS expected_sub_cnt,
  et AS expected_total_cnt, 'PENDING' AS process_status FROM p
