-- stopped runs with the partial audit they left
WITH ev AS (SELECT run_id, event_ts, event, min(comments) AS comments,
    CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk
  FROM run_events GROUP BY run_id, event_ts, event),
ch AS (SELECT * FROM (SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev)
       WHERE rn = 1),
stt AS (SELECT run_id, min(event_ts) AS first_start, max(event_ts) AS last_start, count(DISTINCT event_ts) AS starts
        FROM run_events WHERE event = 'STARTED' GROUP BY run_id),
cl AS (SELECT DISTINCT * FROM change_log)
SELECT ch.run_id, stt.last_start AS started_at, stt.starts,
  (SELECT count(*) FROM cl WHERE cl.run_id = ch.run_id) AS partial_rows,
  (SELECT count(DISTINCT acct_id) FROM cl WHERE cl.run_id = ch.run_id) AS partial_accounts
FROM ch JOIN stt ON stt.run_id = ch.run_id WHERE ch.event = 'STARTED'
