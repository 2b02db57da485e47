-- three runs; an earlier run closes every active main and sub of the numbers it was asked for
WITH q AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n,
    CASE WHEN loaded_at < TIMESTAMP '2025-01-01' THEN 1 WHEN loaded_at < TIMESTAMP '2026-01-01' THEN 2 ELSE 3 END AS run FROM close_requests WHERE acct_number IS NOT NULL),
a AS (SELECT upper(rtrim(acct_number)) AS n, acct_type, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL),
s AS (SELECT q.run, q.n, a.acct_type, a.n IS NOT NULL AS there,
    coalesce(a.st = 'ACTIVE' AND NOT (coalesce(a.acct_type IN (1, 2), false) AND EXISTS (SELECT 1 FROM q e WHERE e.n = q.n AND e.run < q.run)), false) AS act
  FROM q LEFT JOIN a ON a.n = q.n),
f AS (SELECT run, n, bool_or(there) AS there, count(*) FILTER (WHERE act) AS act, count(*) FILTER (WHERE act AND acct_type = 1) AS m, count(*) FILTER (WHERE act AND acct_type = 2) AS s
  FROM s GROUP BY run, n)
SELECT CAST(run AS INTEGER) AS run_no, n AS acct_number,
  CASE WHEN NOT there THEN 'NOT_FOUND' WHEN act = 0 THEN 'ALREADY_CLOSED' WHEN s > 0 THEN 'CLOSE_SUB_THEN_MAIN' WHEN m > 0 THEN 'CLOSE_MAIN_ONLY' ELSE 'UNKNOWN' END AS action_code,
  m AS closed_mains, s AS closed_subs FROM f
