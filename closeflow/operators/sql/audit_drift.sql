-- master rows that disagree with the last audited change of a successful run
WITH ev AS (SELECT run_id, event_ts, event, CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk FROM run_events),
ok AS (SELECT run_id FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev) WHERE rn = 1 AND event = 'SUCCESS'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY change_ts DESC, logged_at DESC, run_id DESC, new_status DESC NULLS LAST, new_closed_dt DESC NULLS LAST) AS rn
  FROM change_log WHERE change_flag AND run_id IN (SELECT run_id FROM ok)) WHERE rn = 1),
d AS (SELECT l.acct_id, l.run_id, l.change_ts, l.new_status, a.status, l.new_closed_dt, a.closed_dt,
    CASE WHEN a.acct_id IS NULL THEN 'MISSING' WHEN upper(rtrim(new_status)) = 'CLOSED' AND upper(rtrim(a.status)) = 'ACTIVE' THEN 'NOT_CLOSED'
      WHEN upper(rtrim(new_status)) IS DISTINCT FROM upper(rtrim(a.status)) THEN 'STATUS' WHEN new_closed_dt IS DISTINCT FROM a.closed_dt THEN 'DATE' END AS drift
  FROM l LEFT JOIN accounts a ON a.acct_id = l.acct_id)
SELECT acct_id, drift, run_id, change_ts, new_status AS audited_status, status AS master_status, new_closed_dt AS audited_closed_dt, closed_dt AS master_closed_dt FROM d WHERE drift IS NOT NULL
