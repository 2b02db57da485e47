-- accounts changed by successful runs started from 2024-04-01 until 2025-04-01, and what they get back
WITH ev AS (SELECT run_id, event_ts, event, CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk FROM run_events),
ok AS (SELECT run_id FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev) WHERE rn = 1 AND event = 'SUCCESS'),
u AS (SELECT ok.run_id, coalesce(min(e.event_ts) >= TIMESTAMP '2024-04-01' AND min(e.event_ts) < TIMESTAMP '2025-04-01', false) AS undone
  FROM ok LEFT JOIN run_events e ON e.run_id = ok.run_id AND e.event = 'STARTED' GROUP BY ok.run_id),
c AS (SELECT d.*, u.undone, a.acct_number AS number, row_number() OVER (PARTITION BY d.acct_id ORDER BY change_ts, logged_at, d.run_id, prev_status NULLS FIRST, prev_closed_dt NULLS FIRST) AS k
  FROM (SELECT DISTINCT * FROM change_log WHERE change_flag) d JOIN u ON u.run_id = d.run_id JOIN accounts a ON a.acct_id = d.acct_id),
f AS (SELECT acct_id, any_value(number) AS number, count(*) FILTER (WHERE undone) AS n, min(k) FILTER (WHERE undone) AS k, coalesce(max(k) FILTER (WHERE NOT undone) > min(k) FILTER (WHERE undone), false) AS kept
  FROM c GROUP BY acct_id HAVING count(*) FILTER (WHERE undone) > 0)
SELECT f.acct_id, f.number AS acct_number, f.n AS undone_changes, CASE WHEN kept THEN 'KEPT' ELSE 'RESTORED' END AS result,
  CASE WHEN NOT kept THEN c.prev_status END AS restored_status, CASE WHEN NOT kept THEN c.prev_closed_dt END AS restored_closed_dt FROM f JOIN c ON c.acct_id = f.acct_id AND c.k = f.k
