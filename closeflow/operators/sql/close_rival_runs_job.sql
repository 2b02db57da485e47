-- what each of three attempts plans to close, and whether it is published
WITH q AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n, CASE WHEN loaded_at < TIMESTAMP '2025-07-01' THEN 'A' ELSE 'B' END AS run FROM close_requests WHERE acct_number IS NOT NULL),
a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n FROM accounts WHERE upper(rtrim(status)) = 'ACTIVE' AND acct_type IN (1, 2))
SELECT 1 AS attempt, 'A' AS run, 0 AS started_from, acct_id, n AS acct_number, 'PUBLISHED' AS result FROM a JOIN q USING (n) WHERE run = 'A'
UNION ALL SELECT 2, 'B', 0, acct_id, n, 'REFUSED' FROM a JOIN q USING (n) WHERE run = 'B'
UNION ALL SELECT 3, 'B', 1, acct_id, n, 'PUBLISHED' FROM a JOIN q USING (n) WHERE run = 'B' AND n NOT IN (SELECT n FROM q WHERE run = 'A')
