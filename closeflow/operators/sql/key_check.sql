-- null and repeated keys of the keyed tables
SELECT 'accounts' AS table_name, 'NULL_KEY' AS problem, NULL::VARCHAR[] AS key_value, count(*) AS row_count
FROM accounts WHERE acct_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'accounts', 'DUPLICATE', [CAST(acct_id AS VARCHAR)], count(*) FROM accounts WHERE acct_id IS NOT NULL
GROUP BY acct_id HAVING count(*) > 1
UNION ALL
SELECT 'close_requests', 'NULL_KEY', NULL::VARCHAR[], count(*) FROM close_requests
WHERE batch_file IS NULL OR line_no IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'close_requests', 'DUPLICATE', [batch_file, CAST(line_no AS VARCHAR)], count(*) FROM close_requests
WHERE batch_file IS NOT NULL AND line_no IS NOT NULL GROUP BY batch_file, line_no HAVING count(*) > 1
UNION ALL
SELECT 'customer_links', 'NULL_KEY', NULL::VARCHAR[], count(*) FROM customer_links WHERE customer_number IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customer_links', 'DUPLICATE', [customer_number], count(*) FROM customer_links WHERE customer_number IS NOT NULL
GROUP BY customer_number HAVING count(*) > 1
UNION ALL
SELECT 'account_map', 'NULL_KEY', NULL::VARCHAR[], count(*) FROM account_map WHERE legacy_acct IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'account_map', 'DUPLICATE', [legacy_acct], count(*) FROM account_map WHERE legacy_acct IS NOT NULL
GROUP BY legacy_acct HAVING count(*) > 1
