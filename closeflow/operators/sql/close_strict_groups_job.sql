-- strict group close log
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL),
mn AS (SELECT n, min(acct_id) AS main_id FROM a WHERE acct_type = 1 GROUP BY n),
ms AS (SELECT mn.n, mn.main_id, a.st AS main_status FROM mn JOIN a ON a.acct_id = mn.main_id),
sc AS (SELECT n, count(*) AS tot, count(*) FILTER (WHERE acct_type = 2) AS ts, count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') AS os,
    count(*) FILTER (WHERE acct_type = 2 AND st = 'CLOSED') AS cs,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'ACTIVE') AS am, count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') AS mc
  FROM a GROUP BY n),
vg AS (SELECT r.n, sc.n IS NOT NULL AS found, ms.main_id, ms.main_status, coalesce(sc.ts, 0) AS ts, coalesce(sc.os, 0) AS os,
    coalesce(sc.cs, 0) AS cs, coalesce(sc.tot, 0) AS tot, coalesce(sc.am, 0) AS am, coalesce(sc.mc, 0) AS mc,
    CASE WHEN ms.main_status = 'CLOSED' AND coalesce(sc.os, 0) > 0 THEN 'Main closed but sub accounts still open'
         WHEN ms.main_status = 'ACTIVE' AND coalesce(sc.os, 0) > 0 THEN 'Cannot close main until all sub accounts are closed'
         WHEN ms.main_id IS NULL AND coalesce(sc.os, 0) > 0 THEN 'Open sub accounts exist but no main account found'
         WHEN ms.main_id IS NULL AND coalesce(sc.ts, 0) > 0 THEN 'Sub accounts exist but no main account found' END AS err
  FROM r LEFT JOIN sc ON sc.n = r.n LEFT JOIN ms ON ms.n = r.n),
gid AS (SELECT n, md5(concat_ws('|', 'run-1', '2024-01-31 12:00:00', n)) AS group_id FROM vg)
SELECT gid.group_id, vg.n AS acct_number, NULL::BIGINT AS acct_id, NULL::INTEGER AS acct_type, NULL::VARCHAR AS prev_status,
  NULL::VARCHAR AS new_status, 'Skipped - no rows for this account number' AS action_taken, TIMESTAMP '2024-01-31 12:00:00' AS log_dt
FROM vg JOIN gid ON gid.n = vg.n WHERE NOT vg.found
UNION ALL
SELECT gid.group_id, a.n, a.acct_id, a.acct_type, a.status, NULL, vg.err, TIMESTAMP '2024-01-31 12:00:00'
FROM vg JOIN gid ON gid.n = vg.n JOIN a ON a.n = vg.n WHERE vg.found AND vg.err IS NOT NULL
UNION ALL
SELECT gid.group_id, a.n, a.acct_id, a.acct_type, 'ACTIVE', 'CLOSED', 'Closed', TIMESTAMP '2024-01-31 12:00:00'
FROM vg JOIN gid ON gid.n = vg.n JOIN a ON a.n = vg.n
WHERE vg.found AND vg.err IS NULL AND a.acct_type IN (1, 2) AND a.st = 'ACTIVE'
UNION ALL
SELECT gid.group_id, vg.n, NULL, 1, 'CLOSED', 'CLOSED', 'No action - already closed', TIMESTAMP '2024-01-31 12:00:00'
FROM vg JOIN gid ON gid.n = vg.n WHERE vg.found AND vg.err IS NULL AND vg.am = 0 AND vg.mc > 0
