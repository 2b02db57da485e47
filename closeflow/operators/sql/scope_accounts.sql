-- requested master rows, each once, raw columns
SELECT a.* FROM accounts a
WHERE upper(rtrim(a.acct_number)) IN (SELECT upper(rtrim(acct_number)) FROM close_requests WHERE acct_number IS NOT NULL)
