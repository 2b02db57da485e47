-- current state of every run from its events
WITH ev AS (SELECT run_id, event_ts, event, min(comments) AS comments,
    CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk
  FROM run_events GROUP BY run_id, event_ts, event),
ch AS (SELECT * FROM (SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev)
       WHERE rn = 1),
stt AS (SELECT run_id, min(event_ts) AS first_start, max(event_ts) AS last_start, count(DISTINCT event_ts) AS starts
        FROM run_events WHERE event = 'STARTED' GROUP BY run_id)
SELECT ch.run_id, ch.event AS status, stt.first_start AS started_at,
  CASE WHEN ch.event IN ('SUCCESS', 'FAILED') THEN ch.event_ts END AS completed_dt, ch.comments,
  coalesce(stt.starts, 0) > 1 AS restarted
FROM ch LEFT JOIN stt ON stt.run_id = ch.run_id
