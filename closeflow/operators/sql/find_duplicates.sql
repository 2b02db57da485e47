-- rows breaking the typed, family or active duplicate rule
WITH a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
typed AS (SELECT n, acct_type, count(*) AS c FROM a WHERE acct_type IS NOT NULL GROUP BY n, acct_type)
SELECT 'typed' AS rule, a.acct_id, a.n AS acct_number, a.acct_type, typed.c AS group_rows
FROM a JOIN typed ON typed.n = a.n AND typed.acct_type = a.acct_type WHERE typed.c > 1
UNION ALL
SELECT 'family', a.acct_id, a.n, a.acct_type, f.t FROM a JOIN f ON f.n = a.n WHERE f.t > 1
UNION ALL
SELECT 'active', a.acct_id, a.n, a.acct_type, f.t FROM a JOIN f ON f.n = a.n WHERE f.am > 1 OR f.asub > 1
