-- one row per column of the nine account tables, measured
SELECT 'accounts' AS table_name, 'acct_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_id IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_id IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE acct_id IS NULL) = 0 AND count(DISTINCT acct_id) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'acct_number' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_number IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_number IS NULL) > 0 AS is_nullable, CAST(max(length(acct_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE acct_number IS NULL) = 0 AND count(DISTINCT acct_number) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'acct_type' AS column_name, 3 AS ordinal, 'int' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_type IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_type IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE acct_type IS NULL) = 0 AND count(DISTINCT acct_type) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'status' AS column_name, 4 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count,
  count(*) FILTER (WHERE status IS NULL) > 0 AS is_nullable, CAST(max(length(status)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE status IS NULL) = 0 AND count(DISTINCT status) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'open_dt' AS column_name, 5 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE open_dt IS NULL) AS null_count,
  count(*) FILTER (WHERE open_dt IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE open_dt IS NULL) = 0 AND count(DISTINCT open_dt) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'closed_dt' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE closed_dt IS NULL) AS null_count,
  count(*) FILTER (WHERE closed_dt IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE closed_dt IS NULL) = 0 AND count(DISTINCT closed_dt) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_name' AS column_name, 7 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE customer_name IS NULL) AS null_count,
  count(*) FILTER (WHERE customer_name IS NULL) > 0 AS is_nullable, CAST(max(length(customer_name)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE customer_name IS NULL) = 0 AND count(DISTINCT customer_name) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'address' AS column_name, 8 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE address IS NULL) AS null_count,
  count(*) FILTER (WHERE address IS NULL) > 0 AS is_nullable, CAST(max(length(address)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE address IS NULL) = 0 AND count(DISTINCT address) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'modify_dt' AS column_name, 9 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE modify_dt IS NULL) AS null_count,
  count(*) FILTER (WHERE modify_dt IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE modify_dt IS NULL) = 0 AND count(DISTINCT modify_dt) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'modify_user' AS column_name, 10 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE modify_user IS NULL) AS null_count,
  count(*) FILTER (WHERE modify_user IS NULL) > 0 AS is_nullable, CAST(max(length(modify_user)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE modify_user IS NULL) = 0 AND count(DISTINCT modify_user) = count(*) AS is_unique, false AS is_identity
FROM accounts
UNION ALL
SELECT 'close_requests' AS table_name, 'batch_file' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE batch_file IS NULL) AS null_count,
  count(*) FILTER (WHERE batch_file IS NULL) > 0 AS is_nullable, CAST(max(length(batch_file)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE batch_file IS NULL) = 0 AND count(DISTINCT batch_file) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'line_no' AS column_name, 2 AS ordinal, 'int' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE line_no IS NULL) AS null_count,
  count(*) FILTER (WHERE line_no IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE line_no IS NULL) = 0 AND count(DISTINCT line_no) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'acct_number' AS column_name, 3 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_number IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_number IS NULL) > 0 AS is_nullable, CAST(max(length(acct_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE acct_number IS NULL) = 0 AND count(DISTINCT acct_number) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'acct_type' AS column_name, 4 AS ordinal, 'int' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_type IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_type IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE acct_type IS NULL) = 0 AND count(DISTINCT acct_type) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'status' AS column_name, 5 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count,
  count(*) FILTER (WHERE status IS NULL) > 0 AS is_nullable, CAST(max(length(status)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE status IS NULL) = 0 AND count(DISTINCT status) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'requested_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE requested_at IS NULL) AS null_count,
  count(*) FILTER (WHERE requested_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE requested_at IS NULL) = 0 AND count(DISTINCT requested_at) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'loaded_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count,
  count(*) FILTER (WHERE loaded_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE loaded_at IS NULL) = 0 AND count(DISTINCT loaded_at) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'close_requests' AS table_name, 'requested_by' AS column_name, 8 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE requested_by IS NULL) AS null_count,
  count(*) FILTER (WHERE requested_by IS NULL) > 0 AS is_nullable, CAST(max(length(requested_by)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE requested_by IS NULL) = 0 AND count(DISTINCT requested_by) = count(*) AS is_unique, false AS is_identity
FROM close_requests
UNION ALL
SELECT 'hold_list' AS table_name, 'acct_number' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_number IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_number IS NULL) > 0 AS is_nullable, CAST(max(length(acct_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE acct_number IS NULL) = 0 AND count(DISTINCT acct_number) = count(*) AS is_unique, false AS is_identity
FROM hold_list
UNION ALL
SELECT 'hold_list' AS table_name, 'fail_on' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE fail_on IS NULL) AS null_count,
  count(*) FILTER (WHERE fail_on IS NULL) > 0 AS is_nullable, CAST(max(length(fail_on)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE fail_on IS NULL) = 0 AND count(DISTINCT fail_on) = count(*) AS is_unique, false AS is_identity
FROM hold_list
UNION ALL
SELECT 'hold_list' AS table_name, 'reason' AS column_name, 3 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS null_count,
  count(*) FILTER (WHERE reason IS NULL) > 0 AS is_nullable, CAST(max(length(reason)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE reason IS NULL) = 0 AND count(DISTINCT reason) = count(*) AS is_unique, false AS is_identity
FROM hold_list
UNION ALL
SELECT 'hold_list' AS table_name, 'added_at' AS column_name, 4 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE added_at IS NULL) AS null_count,
  count(*) FILTER (WHERE added_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE added_at IS NULL) = 0 AND count(DISTINCT added_at) = count(*) AS is_unique, false AS is_identity
FROM hold_list
UNION ALL
SELECT 'hold_list' AS table_name, 'added_by' AS column_name, 5 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE added_by IS NULL) AS null_count,
  count(*) FILTER (WHERE added_by IS NULL) > 0 AS is_nullable, CAST(max(length(added_by)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE added_by IS NULL) = 0 AND count(DISTINCT added_by) = count(*) AS is_unique, false AS is_identity
FROM hold_list
UNION ALL
SELECT 'run_events' AS table_name, 'run_id' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE run_id IS NULL) AS null_count,
  count(*) FILTER (WHERE run_id IS NULL) > 0 AS is_nullable, CAST(max(length(run_id)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE run_id IS NULL) = 0 AND count(DISTINCT run_id) = count(*) AS is_unique, false AS is_identity
FROM run_events
UNION ALL
SELECT 'run_events' AS table_name, 'event' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE event IS NULL) AS null_count,
  count(*) FILTER (WHERE event IS NULL) > 0 AS is_nullable, CAST(max(length(event)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE event IS NULL) = 0 AND count(DISTINCT event) = count(*) AS is_unique, false AS is_identity
FROM run_events
UNION ALL
SELECT 'run_events' AS table_name, 'event_ts' AS column_name, 3 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE event_ts IS NULL) AS null_count,
  count(*) FILTER (WHERE event_ts IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE event_ts IS NULL) = 0 AND count(DISTINCT event_ts) = count(*) AS is_unique, false AS is_identity
FROM run_events
UNION ALL
SELECT 'run_events' AS table_name, 'run_by' AS column_name, 4 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE run_by IS NULL) AS null_count,
  count(*) FILTER (WHERE run_by IS NULL) > 0 AS is_nullable, CAST(max(length(run_by)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE run_by IS NULL) = 0 AND count(DISTINCT run_by) = count(*) AS is_unique, false AS is_identity
FROM run_events
UNION ALL
SELECT 'run_events' AS table_name, 'comments' AS column_name, 5 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE comments IS NULL) AS null_count,
  count(*) FILTER (WHERE comments IS NULL) > 0 AS is_nullable, CAST(max(length(comments)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE comments IS NULL) = 0 AND count(DISTINCT comments) = count(*) AS is_unique, false AS is_identity
FROM run_events
UNION ALL
SELECT 'change_log' AS table_name, 'run_id' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE run_id IS NULL) AS null_count,
  count(*) FILTER (WHERE run_id IS NULL) > 0 AS is_nullable, CAST(max(length(run_id)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE run_id IS NULL) = 0 AND count(DISTINCT run_id) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'acct_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_id IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_id IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE acct_id IS NULL) = 0 AND count(DISTINCT acct_id) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'acct_number' AS column_name, 3 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_number IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_number IS NULL) > 0 AS is_nullable, CAST(max(length(acct_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE acct_number IS NULL) = 0 AND count(DISTINCT acct_number) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'acct_type' AS column_name, 4 AS ordinal, 'int' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct_type IS NULL) AS null_count,
  count(*) FILTER (WHERE acct_type IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE acct_type IS NULL) = 0 AND count(DISTINCT acct_type) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'action_type' AS column_name, 5 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE action_type IS NULL) AS null_count,
  count(*) FILTER (WHERE action_type IS NULL) > 0 AS is_nullable, CAST(max(length(action_type)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE action_type IS NULL) = 0 AND count(DISTINCT action_type) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'prev_status' AS column_name, 6 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE prev_status IS NULL) AS null_count,
  count(*) FILTER (WHERE prev_status IS NULL) > 0 AS is_nullable, CAST(max(length(prev_status)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE prev_status IS NULL) = 0 AND count(DISTINCT prev_status) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'new_status' AS column_name, 7 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE new_status IS NULL) AS null_count,
  count(*) FILTER (WHERE new_status IS NULL) > 0 AS is_nullable, CAST(max(length(new_status)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE new_status IS NULL) = 0 AND count(DISTINCT new_status) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'prev_closed_dt' AS column_name, 8 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE prev_closed_dt IS NULL) AS null_count,
  count(*) FILTER (WHERE prev_closed_dt IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE prev_closed_dt IS NULL) = 0 AND count(DISTINCT prev_closed_dt) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'new_closed_dt' AS column_name, 9 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE new_closed_dt IS NULL) AS null_count,
  count(*) FILTER (WHERE new_closed_dt IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE new_closed_dt IS NULL) = 0 AND count(DISTINCT new_closed_dt) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'change_flag' AS column_name, 10 AS ordinal, 'boolean' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE change_flag IS NULL) AS null_count,
  count(*) FILTER (WHERE change_flag IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE change_flag IS NULL) = 0 AND count(DISTINCT change_flag) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'change_ts' AS column_name, 11 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE change_ts IS NULL) AS null_count,
  count(*) FILTER (WHERE change_ts IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE change_ts IS NULL) = 0 AND count(DISTINCT change_ts) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'logged_at' AS column_name, 12 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE logged_at IS NULL) AS null_count,
  count(*) FILTER (WHERE logged_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE logged_at IS NULL) = 0 AND count(DISTINCT logged_at) = count(*) AS is_unique, false AS is_identity
FROM change_log
UNION ALL
SELECT 'customer_accounts' AS table_name, 'account_number' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE account_number IS NULL) AS null_count,
  count(*) FILTER (WHERE account_number IS NULL) > 0 AS is_nullable, CAST(max(length(account_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE account_number IS NULL) = 0 AND count(DISTINCT account_number) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'account_type' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE account_type IS NULL) AS null_count,
  count(*) FILTER (WHERE account_type IS NULL) > 0 AS is_nullable, CAST(max(length(account_type)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE account_type IS NULL) = 0 AND count(DISTINCT account_type) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_name' AS column_name, 3 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE customer_name IS NULL) AS null_count,
  count(*) FILTER (WHERE customer_name IS NULL) > 0 AS is_nullable, CAST(max(length(customer_name)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE customer_name IS NULL) = 0 AND count(DISTINCT customer_name) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'address' AS column_name, 4 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE address IS NULL) AS null_count,
  count(*) FILTER (WHERE address IS NULL) > 0 AS is_nullable, CAST(max(length(address)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE address IS NULL) = 0 AND count(DISTINCT address) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'open_date' AS column_name, 5 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE open_date IS NULL) AS null_count,
  count(*) FILTER (WHERE open_date IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE open_date IS NULL) = 0 AND count(DISTINCT open_date) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'close_date' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE close_date IS NULL) AS null_count,
  count(*) FILTER (WHERE close_date IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE close_date IS NULL) = 0 AND count(DISTINCT close_date) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'status' AS column_name, 7 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count,
  count(*) FILTER (WHERE status IS NULL) > 0 AS is_nullable, CAST(max(length(status)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE status IS NULL) = 0 AND count(DISTINCT status) = count(*) AS is_unique, false AS is_identity
FROM customer_accounts
UNION ALL
SELECT 'account_map' AS table_name, 'legacy_acct' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE legacy_acct IS NULL) AS null_count,
  count(*) FILTER (WHERE legacy_acct IS NULL) > 0 AS is_nullable, CAST(max(length(legacy_acct)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE legacy_acct IS NULL) = 0 AND count(DISTINCT legacy_acct) = count(*) AS is_unique, false AS is_identity
FROM account_map
UNION ALL
SELECT 'account_map' AS table_name, 'new_acct' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE new_acct IS NULL) AS null_count,
  count(*) FILTER (WHERE new_acct IS NULL) > 0 AS is_nullable, CAST(max(length(new_acct)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE new_acct IS NULL) = 0 AND count(DISTINCT new_acct) = count(*) AS is_unique, false AS is_identity
FROM account_map
UNION ALL
SELECT 'account_map' AS table_name, 'mapped_at' AS column_name, 3 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE mapped_at IS NULL) AS null_count,
  count(*) FILTER (WHERE mapped_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE mapped_at IS NULL) = 0 AND count(DISTINCT mapped_at) = count(*) AS is_unique, false AS is_identity
FROM account_map
UNION ALL
SELECT 'account_map' AS table_name, 'source_file' AS column_name, 4 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count,
  count(*) FILTER (WHERE source_file IS NULL) > 0 AS is_nullable, CAST(max(length(source_file)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE source_file IS NULL) = 0 AND count(DISTINCT source_file) = count(*) AS is_unique, false AS is_identity
FROM account_map
UNION ALL
SELECT 'new_account_list' AS table_name, 'new_acct' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE new_acct IS NULL) AS null_count,
  count(*) FILTER (WHERE new_acct IS NULL) > 0 AS is_nullable, CAST(max(length(new_acct)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE new_acct IS NULL) = 0 AND count(DISTINCT new_acct) = count(*) AS is_unique, false AS is_identity
FROM new_account_list
UNION ALL
SELECT 'new_account_list' AS table_name, 'loaded_at' AS column_name, 2 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count,
  count(*) FILTER (WHERE loaded_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE loaded_at IS NULL) = 0 AND count(DISTINCT loaded_at) = count(*) AS is_unique, false AS is_identity
FROM new_account_list
UNION ALL
SELECT 'new_account_list' AS table_name, 'source_file' AS column_name, 3 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count,
  count(*) FILTER (WHERE source_file IS NULL) > 0 AS is_nullable, CAST(max(length(source_file)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE source_file IS NULL) = 0 AND count(DISTINCT source_file) = count(*) AS is_unique, false AS is_identity
FROM new_account_list
UNION ALL
SELECT 'customer_links' AS table_name, 'customer_number' AS column_name, 1 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE customer_number IS NULL) AS null_count,
  count(*) FILTER (WHERE customer_number IS NULL) > 0 AS is_nullable, CAST(max(length(customer_number)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE customer_number IS NULL) = 0 AND count(DISTINCT customer_number) = count(*) AS is_unique, false AS is_identity
FROM customer_links
UNION ALL
SELECT 'customer_links' AS table_name, 'acct' AS column_name, 2 AS ordinal, 'string' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE acct IS NULL) AS null_count,
  count(*) FILTER (WHERE acct IS NULL) > 0 AS is_nullable, CAST(max(length(acct)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE acct IS NULL) = 0 AND count(DISTINCT acct) = count(*) AS is_unique, false AS is_identity
FROM customer_links
UNION ALL
SELECT 'customer_links' AS table_name, 'updated_at' AS column_name, 3 AS ordinal, 'timestamp_ntz' AS data_type,
  count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count,
  count(*) FILTER (WHERE updated_at IS NULL) > 0 AS is_nullable, NULL::INTEGER AS max_length,
  count(*) FILTER (WHERE updated_at IS NULL) = 0 AND count(DISTINCT updated_at) = count(*) AS is_unique, false AS is_identity
FROM customer_links
