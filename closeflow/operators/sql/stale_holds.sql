-- holds whose number is not requested or not in the master, or whose fail point is unknown
WITH h AS (SELECT upper(rtrim(acct_number)) AS n, upper(rtrim(fail_on)) AS f, count(*) AS c, max(added_at) AS last FROM hold_list GROUP BY ALL),
s AS (SELECT *, NOT EXISTS (SELECT 1 FROM close_requests q WHERE upper(rtrim(q.acct_number)) = n) AS nr, NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(rtrim(a.acct_number)) = n) AS nm,
  coalesce(f NOT IN ('SUB', 'MAIN'), true) AS uf FROM h)
SELECT n AS acct_number, f AS fail_on, nr AS not_requested, nm AS not_in_master, uf AS unknown_fail_on, c AS hold_rows, last AS last_added_at FROM s WHERE nr OR nm OR uf
