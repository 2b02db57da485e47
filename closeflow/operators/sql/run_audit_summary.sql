-- per run: ledger state beside the audit rows it left
WITH ev AS (SELECT run_id, event_ts, event, min(comments) AS comments,
    CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk
  FROM run_events GROUP BY run_id, event_ts, event),
ch AS (SELECT * FROM (SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev)
       WHERE rn = 1),
stt AS (SELECT run_id, min(event_ts) AS first_start, max(event_ts) AS last_start, count(DISTINCT event_ts) AS starts
        FROM run_events WHERE event = 'STARTED' GROUP BY run_id),
lg AS (SELECT ch.run_id, ch.event AS status, stt.first_start AS started_at,
         CASE WHEN ch.event IN ('SUCCESS', 'FAILED') THEN ch.event_ts END AS completed_dt
       FROM ch LEFT JOIN stt ON stt.run_id = ch.run_id),
d AS (SELECT DISTINCT * FROM change_log),
a AS (SELECT run_id, count(*) AS audit_rows, count(*) FILTER (WHERE change_flag) AS changed_rows,
        count(DISTINCT acct_id) AS accounts,
        count(*) FILTER (WHERE logged_at > change_ts + INTERVAL 1 DAY) AS late_rows
      FROM d GROUP BY run_id)
SELECT coalesce(lg.run_id, a.run_id) AS run_id, lg.status, lg.started_at, lg.completed_dt,
  coalesce(a.audit_rows, 0) AS audit_rows, coalesce(a.changed_rows, 0) AS changed_rows,
  coalesce(a.accounts, 0) AS accounts, coalesce(a.late_rows, 0) AS late_rows
FROM lg FULL OUTER JOIN a ON a.run_id = lg.run_id
