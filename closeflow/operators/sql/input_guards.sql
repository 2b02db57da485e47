-- sentinel rows when the set-based close has nothing to work on
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
sf AS (SELECT * FROM f WHERE n IN (SELECT n FROM r)),
k AS (SELECT (SELECT count(*) FROM r) AS nr, (SELECT count(*) FROM accounts) AS nm, (SELECT count(*) FROM sf) AS nf,
        (SELECT count(*) FROM sf WHERE am > 0) AS ne)
SELECT NULL::BIGINT AS acct_id, NULL::VARCHAR AS acct_number, 'SKIP' AS action_type, NULL::VARCHAR AS prev_status,
  NULL::VARCHAR AS new_status,
  CASE WHEN nr = 0 THEN 'Stage empty' WHEN nm = 0 THEN 'TABLE_B_EMPTY' ELSE 'No match' END AS eligibility_reason,
  CASE WHEN nr = 0 THEN 'No close requests to process' WHEN nm = 0 THEN 'Account master is empty'
       ELSE 'No requested account matches the master' END AS fail_reason,
  TIMESTAMP '2024-01-31 12:00:00' AS change_ts, false AS change_flag
FROM k WHERE nr = 0 OR nm = 0 OR nf = 0
UNION ALL
SELECT a.acct_id, a.n, 'SKIP', a.status, a.status, CASE WHEN am > 0 AND asub > 0 THEN 'Main active, sub active' WHEN am > 0 THEN 'Main active, no sub' WHEN asub > 0 THEN 'Main closed, sub active' ELSE 'No eligible close' END, 'Not eligible', TIMESTAMP '2024-01-31 12:00:00', false
FROM a JOIN sf ON sf.n = a.n CROSS JOIN k WHERE nr > 0 AND nm > 0 AND nf > 0 AND ne = 0
