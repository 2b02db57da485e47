-- eligible rows still active after the matrix close
SELECT NULL::VARCHAR AS acct_number, NULL::BIGINT AS acct_id, NULL::INTEGER AS acct_type, NULL::VARCHAR AS kind,
  NULL::INTEGER AS error_num
WHERE false
