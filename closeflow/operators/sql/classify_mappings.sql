-- each distinct mapping classified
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
    ELSE 'NEEDS_CREATION' END AS mapping_class FROM d)
SELECT legacy_acct, new_acct, mapping_class FROM cls
