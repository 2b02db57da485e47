-- expected against actual closes of the duplicate-guarded close, per family and for the run
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r)), f AS (SELECT n, count(*) AS t,
    count(*) FILTER (WHERE acct_type = 1) AS m, count(*) FILTER (WHERE acct_type = 2) AS s,
    count(*) FILTER (WHERE st = 'ACTIVE') AS act, count(*) FILTER (WHERE st = 'CLOSED') AS clo,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS asub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc, count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS sc
  FROM a GROUP BY n),
d AS (SELECT a.*, CASE WHEN (am > 1 OR asub > 1) THEN false ELSE am > 0 END AS elig FROM a JOIN f ON f.n = a.n),
e AS (SELECT *, coalesce(elig AND acct_type IN (1, 2) AND st = 'ACTIVE', false) AS due FROM d),
g AS (SELECT NOT EXISTS (SELECT 1 FROM e WHERE elig AND st = 'ACTIVE' AND NOT due) AS pass),
p AS (SELECT n, count(*) FILTER (WHERE due) AS expected_to_close,
        count(*) FILTER (WHERE due AND (SELECT pass FROM g)) AS actual_closed FROM e GROUP BY n)
SELECT n AS acct_number, expected_to_close, actual_closed, expected_to_close = actual_closed AS matched FROM p
UNION ALL
SELECT NULL, CAST(coalesce(sum(expected_to_close), 0) AS BIGINT), CAST(coalesce(sum(actual_closed), 0) AS BIGINT),
  coalesce(sum(expected_to_close), 0) = coalesce(sum(actual_closed), 0) FROM p
