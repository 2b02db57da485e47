-- request stage from distinct good lines
WITH l AS (SELECT DISTINCT * FROM close_requests),
good AS (SELECT * FROM l WHERE acct_number IS NOT NULL AND trim(acct_number) <> '' AND (acct_type IS NULL OR acct_type IN (1, 2)))
SELECT upper(rtrim(acct_number)) AS acct_number, acct_type, count(*) AS request_lines, min(requested_at) AS first_requested_at,
  max(loaded_at) AS last_loaded_at
FROM good GROUP BY 1, 2
