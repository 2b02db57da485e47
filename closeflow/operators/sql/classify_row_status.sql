-- strict close status per requested row
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL), a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL),
fam AS (SELECT n, count(*) FILTER (WHERE acct_type = 1) > 0 AS has_main,
    count(*) FILTER (WHERE acct_type = 2 AND st = 'ACTIVE') > 0 AS has_open_sub,
    count(*) FILTER (WHERE acct_type = 1 AND st = 'CLOSED') > 0 AS closed_main FROM a GROUP BY n),
rs AS (SELECT a.acct_id, a.n, a.acct_type, a.status, fam.has_main, fam.has_open_sub,
  CASE WHEN a.acct_type = 2 AND NOT fam.has_main THEN 'ORPHAN_SUB_NO_MAIN'
       WHEN a.acct_type = 2 AND a.st = 'ACTIVE' AND fam.closed_main THEN 'SUB_ACTIVE_MAIN_CLOSED'
       WHEN a.acct_type = 1 AND fam.has_open_sub THEN 'MAIN_CANNOT_CLOSE_SUB_OPEN'
       WHEN a.st = 'ACTIVE' THEN 'CAN_CLOSE' WHEN a.st = 'CLOSED' THEN 'ALREADY_CLOSED' ELSE 'ERROR_UNKNOWN' END AS close_status
  FROM a JOIN fam ON fam.n = a.n WHERE a.n IN (SELECT n FROM r))
SELECT acct_id, n AS acct_number, acct_type, status, has_main, has_open_sub, close_status FROM rs
