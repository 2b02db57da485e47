-- numbers named by more than one distinct request line
WITH l AS (SELECT DISTINCT batch_file, line_no, acct_number, loaded_at FROM close_requests WHERE acct_number IS NOT NULL)
SELECT upper(rtrim(acct_number)) AS acct_number, count(*) AS request_lines, count(DISTINCT batch_file) AS files,
  count(DISTINCT acct_number) AS spellings, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM l GROUP BY 1 HAVING count(*) > 1
