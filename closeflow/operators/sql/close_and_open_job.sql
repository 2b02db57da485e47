-- close mapped legacy accounts, open missing new numbers, backfill listed numbers
WITH lm AS (SELECT DISTINCT upper(rtrim(legacy_acct)) AS n FROM account_map WHERE legacy_acct IS NOT NULL AND upper(rtrim(legacy_acct)) <> ''),
present AS (SELECT DISTINCT upper(rtrim(account_number)) AS n FROM customer_accounts WHERE account_number IS NOT NULL AND upper(rtrim(account_number)) <> ''),
pairs AS (SELECT DISTINCT upper(rtrim(legacy_acct)) AS l, upper(rtrim(new_acct)) AS nw FROM account_map
    WHERE legacy_acct IS NOT NULL AND new_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
newn AS (SELECT DISTINCT nw AS n FROM pairs WHERE l IN (SELECT n FROM present) AND nw NOT IN (SELECT n FROM present)),
listed AS (SELECT DISTINCT upper(rtrim(new_acct)) AS n FROM new_account_list WHERE new_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
bf AS (SELECT n FROM listed WHERE n NOT IN (SELECT n FROM present) AND n NOT IN (SELECT n FROM newn))
SELECT 'run-1' AS run_id, ca.account_number AS account,
  CASE WHEN ca.close_date IS NULL THEN 'CLOSE OLD ACCOUNT' ELSE 'NO ACTION' END AS action_taken,
  ca.open_date AS open_before, ca.close_date AS close_before, ca.open_date AS open_after,
  CASE WHEN ca.close_date IS NULL THEN TIMESTAMP '2024-01-31 12:00:00' ELSE ca.close_date END AS close_after, NULL::VARCHAR AS error_message
FROM customer_accounts ca WHERE upper(rtrim(ca.account_number)) IN (SELECT n FROM lm)
UNION ALL
SELECT 'run-1', n, 'INSERT NEW ACCOUNT', NULL::TIMESTAMP, NULL::TIMESTAMP, TIMESTAMP '2024-01-31 12:00:00', NULL::TIMESTAMP, NULL::VARCHAR FROM newn
UNION ALL
SELECT 'run-1', n, 'BACKFILL ACCOUNT', NULL::TIMESTAMP, NULL::TIMESTAMP, TIMESTAMP '2024-01-31 12:00:00', NULL::TIMESTAMP, NULL::VARCHAR FROM bf
