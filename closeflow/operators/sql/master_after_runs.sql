-- master overlaid with the latest change of successful runs
WITH ev AS (SELECT run_id, event_ts, event, min(comments) AS comments,
    CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk
  FROM run_events GROUP BY run_id, event_ts, event),
ch AS (SELECT * FROM (SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev)
       WHERE rn = 1),
stt AS (SELECT run_id, min(event_ts) AS first_start, max(event_ts) AS last_start, count(DISTINCT event_ts) AS starts
        FROM run_events WHERE event = 'STARTED' GROUP BY run_id),
c AS (SELECT * FROM change_log WHERE change_flag AND run_id IN (SELECT run_id FROM ch WHERE event = 'SUCCESS')),
g AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY acct_id
        ORDER BY change_ts DESC, logged_at DESC, run_id DESC, new_status DESC NULLS LAST, new_closed_dt DESC NULLS LAST) AS rn FROM c)
      WHERE rn = 1)
SELECT a.acct_id, a.acct_number,
  CASE WHEN g.acct_id IS NOT NULL THEN g.new_status ELSE a.status END AS status,
  CASE WHEN g.acct_id IS NOT NULL THEN g.new_closed_dt ELSE a.closed_dt END AS closed_dt,
  g.run_id AS last_run_id
FROM accounts a LEFT JOIN g ON g.acct_id = a.acct_id
