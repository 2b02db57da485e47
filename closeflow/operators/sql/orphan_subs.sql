-- subs whose family has no main
SELECT a.acct_id, upper(rtrim(a.acct_number)) AS acct_number, a.acct_type, a.status FROM accounts a
WHERE a.acct_type = 2 AND a.acct_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts b WHERE b.acct_type = 1 AND upper(rtrim(b.acct_number)) = upper(rtrim(a.acct_number)))
