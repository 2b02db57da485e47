-- expected against actual counts per family of the set-based close
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
d AS (SELECT a.*, f.am > 0 AS elig, coalesce(f.am > 0 AND a.acct_type IN (1, 2) AND a.st = 'ACTIVE', false) AS due
      FROM a JOIN f ON f.n = a.n),
g AS (SELECT NOT EXISTS (SELECT 1 FROM d WHERE elig AND st = 'ACTIVE' AND NOT due) AS pass),
c AS (SELECT d.*, g.pass AND due AS flag FROM d CROSS JOIN g)
SELECT n AS acct_number, count(*) AS total_per_acct,
  count(*) FILTER (WHERE acct_type = 1) AS total_main, count(*) FILTER (WHERE acct_type = 2) AS total_sub,
  count(*) FILTER (WHERE st = 'ACTIVE') AS total_active,
  count(*) FILTER (WHERE st = 'ACTIVE' AND elig) AS total_active_eligible,
  count(*) FILTER (WHERE st = 'CLOSED') AS total_closed,
  count(*) FILTER (WHERE st = 'CLOSED' AND elig) AS total_closed_eligible,
  count(*) FILTER (WHERE flag) AS actual_total_updated,
  count(*) FILTER (WHERE flag AND acct_type = 1) AS actual_main_updated,
  count(*) FILTER (WHERE flag AND acct_type = 2) AS actual_sub_updated,
  TIMESTAMP '2024-01-31 12:00:00' AS change_ts
FROM c GROUP BY n
