-- request lines and closes by number; a close is requested if a request was loaded by then
WITH ev AS (SELECT run_id, event_ts, event, CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk FROM run_events),
ok AS (SELECT run_id FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev) WHERE rn = 1 AND event = 'SUCCESS'),
q AS (SELECT upper(rtrim(acct_number)) AS n, batch_file, line_no, loaded_at FROM close_requests WHERE acct_number IS NOT NULL),
r AS (SELECT n, count(DISTINCT (batch_file, line_no)) AS lines, min(loaded_at) AS first FROM q GROUP BY n),
c AS (SELECT upper(rtrim(acct_number)) AS n, change_ts FROM (SELECT DISTINCT * FROM change_log)
  WHERE change_flag AND upper(rtrim(new_status)) = 'CLOSED' AND acct_number IS NOT NULL AND run_id IN (SELECT run_id FROM ok)),
m AS (SELECT c.n, c.change_ts, EXISTS (SELECT 1 FROM q WHERE q.n = c.n AND q.loaded_at <= c.change_ts) AS asked FROM c),
k AS (SELECT n, count(*) FILTER (WHERE asked) AS a, count(*) FILTER (WHERE NOT asked) AS u, min(change_ts) FILTER (WHERE asked) AS first FROM m GROUP BY n)
SELECT coalesce(r.n, k.n) AS acct_number, coalesce(lines, 0) AS request_lines, r.first AS first_loaded_at, coalesce(a, 0) AS requested_closes, coalesce(u, 0) AS unrequested_closes,
  k.first AS first_closed_at, CASE WHEN a > 0 THEN 'DONE' WHEN r.n IS NOT NULL THEN 'PENDING' ELSE 'NOT_REQUESTED' END AS outcome
FROM r FULL JOIN k ON k.n = r.n
