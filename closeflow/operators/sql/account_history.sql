-- per account, the changes of successful runs in order
WITH ev AS (SELECT run_id, event_ts, event, min(comments) AS comments,
    CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk
  FROM run_events GROUP BY run_id, event_ts, event),
ch AS (SELECT * FROM (SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev)
       WHERE rn = 1),
stt AS (SELECT run_id, min(event_ts) AS first_start, max(event_ts) AS last_start, count(DISTINCT event_ts) AS starts
        FROM run_events WHERE event = 'STARTED' GROUP BY run_id),
c AS (SELECT DISTINCT acct_id, run_id, change_ts, logged_at, prev_status, new_status, prev_closed_dt, new_closed_dt
      FROM change_log WHERE change_flag AND run_id IN (SELECT run_id FROM ch WHERE event = 'SUCCESS'))
SELECT acct_id,
  CAST(row_number() OVER (PARTITION BY acct_id ORDER BY change_ts, logged_at, run_id, new_status NULLS FIRST,
       new_closed_dt NULLS FIRST, prev_status NULLS FIRST, prev_closed_dt NULLS FIRST) AS INTEGER) AS seq,
  run_id, change_ts, prev_status, new_status, prev_closed_dt, new_closed_dt
FROM c
