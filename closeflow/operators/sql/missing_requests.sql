-- requested numbers absent from the master
WITH r AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests WHERE acct_number IS NOT NULL)
SELECT r.n AS acct_number, 'SKIP' AS eligibility, 'NA' AS action_type, 'FAIL' AS status_flag,
  'Account not found in system' AS status_details
FROM r WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(rtrim(a.acct_number)) = r.n)
