-- master and legacy layouts on one canonical schema
SELECT 'master' AS layout, acct_id, upper(rtrim(acct_number)) AS acct_number, acct_type, upper(rtrim(status)) AS status,
  open_dt, closed_dt, customer_name, address
FROM accounts
UNION ALL
SELECT 'legacy',
  ('0x' || substr(md5(concat_ws('|', account_number, account_type, customer_name, address,
      strftime(open_date, '%Y-%m-%d %H:%M:%S.%f'), strftime(close_date, '%Y-%m-%d %H:%M:%S.%f'), status)), 1, 15))::BIGINT,
  upper(rtrim(account_number)),
  CAST(CASE WHEN account_type IS NULL THEN NULL WHEN upper(rtrim(account_type)) = 'MAIN' THEN 1 ELSE 2 END AS INTEGER),
  CASE WHEN close_date IS NULL THEN 'ACTIVE' ELSE 'CLOSED' END, open_date, close_date, customer_name, address
FROM customer_accounts
