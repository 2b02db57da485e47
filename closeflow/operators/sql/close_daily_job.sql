-- the master after the newest day's requests are closed
WITH q AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM close_requests
  WHERE acct_number IS NOT NULL AND CAST(loaded_at AS DATE) = (SELECT max(CAST(loaded_at AS DATE)) FROM close_requests)),
c AS (SELECT *, coalesce(upper(rtrim(status)) = 'ACTIVE' AND acct_type IN (1, 2) AND upper(rtrim(acct_number)) IN (SELECT n FROM q), false) AS closed FROM accounts)
SELECT acct_id, acct_number, acct_type, CASE WHEN closed THEN 'CLOSED' ELSE status END AS status, open_dt,
  CASE WHEN closed THEN TIMESTAMP '2024-01-31 12:00:00' ELSE closed_dt END AS closed_dt, customer_name, address, modify_dt, modify_user, closed FROM c
