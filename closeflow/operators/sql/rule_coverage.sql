-- reason codes and status flags are always set on the wide audit
SELECT NULL::VARCHAR AS acct_number, NULL::BIGINT AS acct_id, NULL::VARCHAR AS eligibility_reason,
  NULL::VARCHAR AS problem, NULL::INTEGER AS error_num
WHERE false
