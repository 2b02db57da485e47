-- typed close with duplicate quarantine; an active quarantined sub fails its family's closes
WITH a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st,
    count(*) OVER (PARTITION BY upper(rtrim(acct_number)), acct_type) AS c FROM accounts WHERE acct_number IS NOT NULL),
q AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n, acct_type FROM close_requests WHERE acct_number IS NOT NULL AND acct_type IS NOT NULL),
b AS (SELECT DISTINCT n FROM a WHERE c > 1 AND acct_type = 2 AND st = 'ACTIVE'),
s AS (SELECT *, CASE WHEN acct_type IS NOT NULL AND c > 1 THEN 'DUPLICATE' WHEN st = 'ACTIVE' AND acct_type = 2 THEN 'CLOSE_SUB' WHEN st = 'ACTIVE' AND acct_type = 1 THEN 'CLOSE_MAIN' ELSE 'NO_ACTION' END AS code
  FROM a WHERE (acct_type IS NOT NULL AND c > 1) OR EXISTS (SELECT 1 FROM q WHERE q.n = a.n AND q.acct_type = a.acct_type)),
r AS (SELECT *, CASE WHEN code LIKE 'CLOSE%' THEN CASE WHEN n IN (SELECT n FROM b) THEN 'FAIL' ELSE 'SUCCESS' END WHEN code = 'DUPLICATE' THEN code ELSE 'SKIPPED' END AS result FROM s)
SELECT 'run-1' AS run_id, acct_id, n AS acct_number, acct_type, code AS action_code, status AS prev_status, CASE WHEN result = 'SUCCESS' THEN 'CLOSED' ELSE status END AS new_status,
  CASE WHEN result = 'SUCCESS' THEN TIMESTAMP '2024-01-31 12:00:00' ELSE closed_dt END AS new_closed_dt, result FROM r
