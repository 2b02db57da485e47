-- matrix over active rows only
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL),
a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type FROM accounts
      WHERE upper(rtrim(acct_number)) IN (SELECT n FROM r) AND upper(rtrim(status)) = 'ACTIVE'),
f AS (SELECT n, count(*) FILTER (WHERE acct_type = 1) AS am, count(*) FILTER (WHERE acct_type = 2) AS asub FROM a GROUP BY n)
SELECT a.n AS acct_number, a.acct_id, a.acct_type,
  CASE WHEN am = 1 THEN 'ELIGIBLE_CLOSE' ELSE 'SKIP' END AS eligibility,
  CASE WHEN am = 1 AND asub > 0 THEN 'CLOSE_SUB_AND_MAIN' WHEN am = 1 THEN 'CLOSE_MAIN' ELSE 'NA' END AS action_type
FROM a JOIN f ON f.n = a.n
