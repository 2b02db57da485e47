-- every account at every month end, by its last change before the midnight after it
WITH ev AS (SELECT run_id, event_ts, event, CASE event WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 WHEN 'STARTED' THEN 0 ELSE -1 END AS rk FROM run_events),
ok AS (SELECT run_id FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, rk DESC, event DESC) AS rn FROM ev) WHERE rn = 1 AND event = 'SUCCESS'),
m AS (SELECT CAST(range AS TIMESTAMP) AS midnight FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2027-01-02', INTERVAL 1 MONTH)),
c AS (SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY change_ts, logged_at, run_id, prev_status NULLS FIRST, new_status NULLS FIRST) AS k
  FROM change_log WHERE change_flag AND run_id IN (SELECT run_id FROM ok)),
s AS (SELECT m.midnight, a.acct_id, a.acct_type, a.status, a.closed_dt, max(c.k) FILTER (WHERE c.change_ts < m.midnight) AS k, count(c.k) AS n
  FROM m JOIN accounts a ON a.open_dt < m.midnight LEFT JOIN c ON c.acct_id = a.acct_id GROUP BY ALL),
v AS (SELECT s.midnight, s.acct_type, upper(rtrim(CASE WHEN s.n > 0 AND s.k IS NULL THEN c.prev_status WHEN s.n > 0 THEN c.new_status
    WHEN upper(rtrim(s.status)) = 'CLOSED' AND s.closed_dt >= s.midnight THEN 'ACTIVE' ELSE s.status END)) AS status
  FROM s LEFT JOIN c ON c.acct_id = s.acct_id AND c.k = coalesce(s.k, 1))
SELECT CAST(midnight - INTERVAL 1 DAY AS DATE) AS month_end, acct_type, status, count(*) AS account_count FROM v GROUP BY ALL
