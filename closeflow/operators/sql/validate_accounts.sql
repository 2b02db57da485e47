-- master rows breaking a rule, one row per problem
SELECT acct_id, 'NULL_NUMBER' AS problem, NULL::VARCHAR AS value FROM accounts WHERE acct_number IS NULL
UNION ALL SELECT acct_id, 'NUMBER_NOT_NORMAL', acct_number FROM accounts WHERE acct_number <> upper(trim(acct_number))
UNION ALL SELECT acct_id, 'UNKNOWN_TYPE', CAST(acct_type AS VARCHAR) FROM accounts WHERE acct_type IS NULL OR acct_type NOT IN (1, 2)
UNION ALL SELECT acct_id, 'UNKNOWN_STATUS', status FROM accounts WHERE status IS NULL OR upper(rtrim(status)) NOT IN ('ACTIVE', 'CLOSED')
UNION ALL SELECT acct_id, 'STATUS_NOT_NORMAL', status FROM accounts WHERE upper(rtrim(status)) IN ('ACTIVE', 'CLOSED') AND status <> upper(rtrim(status))
UNION ALL SELECT acct_id, 'CLOSED_WITHOUT_DATE', NULL FROM accounts WHERE upper(rtrim(status)) = 'CLOSED' AND closed_dt IS NULL
UNION ALL SELECT acct_id, 'ACTIVE_WITH_DATE', NULL FROM accounts WHERE upper(rtrim(status)) = 'ACTIVE' AND closed_dt IS NOT NULL
UNION ALL SELECT acct_id, 'CLOSED_BEFORE_OPEN', NULL FROM accounts WHERE closed_dt < open_dt
