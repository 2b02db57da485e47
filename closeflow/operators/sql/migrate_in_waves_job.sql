-- three waves; between them only the open rows of each number matter: t1 to t3 hold these as a wave begins
WITH m AS (SELECT upper(rtrim(legacy_acct)) AS l, upper(rtrim(new_acct)) AS nw,
    CASE WHEN mapped_at < TIMESTAMP '2025-01-01' THEN 1 WHEN mapped_at < TIMESTAMP '2026-01-01' THEN 2 ELSE 3 END AS wave
  FROM account_map WHERE legacy_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
listed AS (SELECT upper(rtrim(new_acct)) AS n FROM new_account_list WHERE upper(rtrim(new_acct)) <> ''),
t1 AS (SELECT upper(rtrim(account_number)) AS n, count(*) FILTER (WHERE close_date IS NULL) AS act FROM customer_accounts WHERE account_number IS NOT NULL GROUP BY 1),
p1 AS (SELECT DISTINCT l, nw FROM m WHERE wave = 1),
d1 AS (SELECT l, nw, CASE WHEN l NOT IN (SELECT n FROM t1) THEN 'LEGACY_NOT_FOUND' WHEN nw IN (SELECT n FROM listed) THEN 'ALREADY_IN_CSV'
    WHEN nw IN (SELECT n FROM t1) THEN 'ALREADY_IN_SYSTEM' END AS direct FROM p1),
c1 AS (SELECT l, nw, coalesce(direct, CASE WHEN bool_or(direct = 'ALREADY_IN_CSV') OVER (PARTITION BY l) THEN 'ALREADY_IN_CSV'
    WHEN bool_or(direct = 'ALREADY_IN_SYSTEM') OVER (PARTITION BY l) THEN 'ALREADY_IN_SYSTEM' ELSE 'NEEDS_CREATION' END) AS cls FROM d1),
r1 AS (SELECT 1 AS wave, l, nw, cls, coalesce(act, 0) AS act FROM c1 LEFT JOIN t1 ON n = l),
t2 AS (SELECT n, sum(act) AS act FROM (SELECT n, CASE WHEN n IN (SELECT l FROM c1) THEN 0 ELSE act END AS act FROM t1
    UNION ALL SELECT nw, act FROM r1 WHERE cls = 'NEEDS_CREATION' AND act > 0) GROUP BY n),
p2 AS (SELECT DISTINCT l, nw FROM m WHERE wave = 2),
d2 AS (SELECT l, nw, CASE WHEN l NOT IN (SELECT n FROM t2) THEN 'LEGACY_NOT_FOUND' WHEN nw IN (SELECT n FROM listed) THEN 'ALREADY_IN_CSV'
    WHEN nw IN (SELECT n FROM t2) THEN 'ALREADY_IN_SYSTEM' END AS direct FROM p2),
c2 AS (SELECT l, nw, coalesce(direct, CASE WHEN bool_or(direct = 'ALREADY_IN_CSV') OVER (PARTITION BY l) THEN 'ALREADY_IN_CSV'
    WHEN bool_or(direct = 'ALREADY_IN_SYSTEM') OVER (PARTITION BY l) THEN 'ALREADY_IN_SYSTEM' ELSE 'NEEDS_CREATION' END) AS cls FROM d2),
r2 AS (SELECT 2 AS wave, l, nw, cls, coalesce(act, 0) AS act FROM c2 LEFT JOIN t2 ON n = l),
t3 AS (SELECT n, sum(act) AS act FROM (SELECT n, CASE WHEN n IN (SELECT l FROM c2) THEN 0 ELSE act END AS act FROM t2
    UNION ALL SELECT nw, act FROM r2 WHERE cls = 'NEEDS_CREATION' AND act > 0) GROUP BY n),
p3 AS (SELECT DISTINCT l, nw FROM m WHERE wave = 3),
d3 AS (SELECT l, nw, CASE WHEN l NOT IN (SELECT n FROM t3) THEN 'LEGACY_NOT_FOUND' WHEN nw IN (SELECT n FROM listed) THEN 'ALREADY_IN_CSV'
    WHEN nw IN (SELECT n FROM t3) THEN 'ALREADY_IN_SYSTEM' END AS direct FROM p3),
c3 AS (SELECT l, nw, coalesce(direct, CASE WHEN bool_or(direct = 'ALREADY_IN_CSV') OVER (PARTITION BY l) THEN 'ALREADY_IN_CSV'
    WHEN bool_or(direct = 'ALREADY_IN_SYSTEM') OVER (PARTITION BY l) THEN 'ALREADY_IN_SYSTEM' ELSE 'NEEDS_CREATION' END) AS cls FROM d3),
r3 AS (SELECT 3 AS wave, l, nw, cls, coalesce(act, 0) AS act FROM c3 LEFT JOIN t3 ON n = l)
SELECT wave, l AS legacy_acct, nw AS new_acct, cls AS mapping_class, CAST(act AS BIGINT) AS closed_rows,
  CAST(CASE WHEN cls = 'NEEDS_CREATION' THEN act ELSE 0 END AS BIGINT) AS inserted_rows
FROM (FROM r1 UNION ALL FROM r2 UNION ALL FROM r3)
