-- request lines with the runs that took them up and the closes of their number
WITH ev AS (SELECT run_id, event_ts, event, CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk FROM run_events),
ok AS (SELECT run_id FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev) WHERE rn = 1 AND event = 'SUCCESS'),
l AS (SELECT batch_file, line_no, min(acct_number) AS acct_number FROM close_requests GROUP BY ALL),
t AS (SELECT DISTINCT batch_file, line_no, run_id, run_id IN (SELECT run_id FROM ok) AS good FROM run_requests),
n AS (SELECT batch_file, line_no, count(*) AS runs, count(*) FILTER (WHERE good) AS good FROM t GROUP BY ALL),
c AS (SELECT l.batch_file, l.line_no, count(DISTINCT g.acct_id) AS closed, min(g.change_ts) AS first FROM l
  JOIN t ON t.good AND t.batch_file = l.batch_file AND t.line_no = l.line_no
  JOIN change_log g ON g.run_id = t.run_id AND g.change_flag AND upper(rtrim(g.new_status)) = 'CLOSED' AND upper(rtrim(g.acct_number)) = upper(rtrim(l.acct_number)) GROUP BY ALL)
SELECT l.batch_file, l.line_no, l.acct_number, coalesce(runs, 0) AS runs, coalesce(good, 0) AS successful_runs, coalesce(closed, 0) AS closed_accounts, first AS first_closed_at,
  CASE WHEN closed > 0 THEN 'CLOSED' WHEN good > 0 THEN 'NOTHING_CLOSED' WHEN runs > 0 THEN 'NOT_SUCCESSFUL' ELSE 'WAITING' END AS outcome
FROM l LEFT JOIN n USING (batch_file, line_no) LEFT JOIN c USING (batch_file, line_no)
