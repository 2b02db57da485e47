-- migration diagnostics
WITH pairs AS (SELECT DISTINCT upper(rtrim(legacy_acct)) AS l, upper(rtrim(new_acct)) AS nw FROM account_map
    WHERE legacy_acct IS NOT NULL AND new_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
known AS (SELECT DISTINCT upper(rtrim(account_number)) AS n FROM customer_accounts WHERE account_number IS NOT NULL),
listed AS (SELECT DISTINCT upper(rtrim(new_acct)) AS n FROM new_account_list WHERE new_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
d AS (SELECT l, nw, CASE WHEN l NOT IN (SELECT n FROM known) THEN 'LEGACY_NOT_FOUND'
        WHEN nw IN (SELECT n FROM listed) THEN 'ALREADY_IN_CSV'
        WHEN nw IN (SELECT n FROM known) THEN 'ALREADY_IN_SYSTEM' END AS direct FROM pairs),
cls AS (SELECT l AS legacy_acct, nw AS new_acct, CASE WHEN direct IS NOT NULL THEN direct
    WHEN EXISTS (SELECT 1 FROM d d2 WHERE d2.l = d.l AND d2.direct = 'ALREADY_IN_CSV') THEN 'ALREADY_IN_CSV'
    WHEN EXISTS (SELECT 1 FROM d d2 WHERE d2.l = d.l AND d2.direct = 'ALREADY_IN_SYSTEM') THEN 'ALREADY_IN_SYSTEM'
    ELSE 'NEEDS_CREATION' END AS mapping_class FROM d), ins AS (SELECT c.new_acct AS account_number, ca.account_type, ca.customer_name, ca.address, TIMESTAMP '2024-01-31 12:00:00' AS open_date,
    NULL::TIMESTAMP AS close_date, 'OPEN' AS status
  FROM cls c JOIN customer_accounts ca ON upper(rtrim(ca.account_number)) = c.legacy_acct
  WHERE c.mapping_class = 'NEEDS_CREATION' AND ca.close_date IS NULL), cnt AS (SELECT c.legacy_acct, c.new_acct,
    (SELECT count(*) FROM customer_accounts ca WHERE ca.close_date IS NULL AND upper(rtrim(ca.account_number)) = c.legacy_acct) AS legacy_active_count,
    (SELECT count(*) FROM ins WHERE ins.account_number = c.new_acct) AS to_insert_count
  FROM cls c WHERE c.mapping_class <> 'LEGACY_NOT_FOUND'),
cntv AS (SELECT *, CASE WHEN legacy_active_count = to_insert_count THEN 'Counts verified' ELSE 'Count mismatch' END AS verdict FROM cnt),
lg AS (SELECT upper(rtrim(account_number)) AS l,
    count(*) FILTER (WHERE upper(rtrim(account_type)) = 'MAIN' AND close_date IS NOT NULL) AS closed_main,
    count(*) FILTER (WHERE upper(rtrim(account_type)) = 'MAIN' AND close_date IS NULL) AS main_active,
    count(*) FILTER (WHERE account_type IS NOT NULL AND upper(rtrim(account_type)) <> 'MAIN' AND close_date IS NULL) AS sub_open,
    count(*) FILTER (WHERE close_date IS NULL) AS act
  FROM customer_accounts GROUP BY 1)
SELECT legacy_acct, new_acct, 'INFO' AS event_type, 'Mapping skipped because legacy acct not found in snapshot' AS message,
  NULL::VARCHAR AS details FROM cls WHERE mapping_class = 'LEGACY_NOT_FOUND'
UNION ALL
SELECT c.legacy_acct, c.new_acct, 'WARN', 'Main account closed but one or more SUB accounts are OPEN - manual review required',
  'MainActive=' || lg.main_active || '; SubOpen=' || lg.sub_open
FROM cls c JOIN lg ON lg.l = c.legacy_acct WHERE c.mapping_class = 'NEEDS_CREATION' AND lg.closed_main > 0 AND lg.sub_open > 0
UNION ALL
SELECT c.legacy_acct, c.new_acct, 'INFO', 'No active legacy rows to migrate (all legacy closed)', NULL
FROM cls c LEFT JOIN lg ON lg.l = c.legacy_acct WHERE c.mapping_class = 'NEEDS_CREATION' AND coalesce(lg.act, 0) = 0
UNION ALL
SELECT legacy_acct, new_acct, 'WARN', 'Active legacy count does not match number of new accounts to be created',
  'LegacyActive=' || legacy_active_count || '; NewInserts=' || to_insert_count
FROM cntv WHERE verdict = 'Count mismatch'
