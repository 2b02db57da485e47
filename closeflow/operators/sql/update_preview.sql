-- link rows whose account would really change
WITH src AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM accounts WHERE acct_number IS NOT NULL)
SELECT l.customer_number, l.acct AS old_acct, upper(rtrim(l.customer_number)) AS new_acct FROM customer_links l
WHERE upper(rtrim(l.customer_number)) IN (SELECT n FROM src)
  AND (l.acct IS NULL OR upper(rtrim(l.acct)) <> upper(rtrim(l.customer_number)))
