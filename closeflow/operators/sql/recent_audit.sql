-- audit rows of the five minutes up to the latest change
WITH m AS (SELECT max(change_ts) AS t FROM change_log)
SELECT c.* FROM change_log c, m WHERE c.change_ts >= m.t - INTERVAL 5 MINUTE AND c.change_ts <= m.t
ORDER BY c.change_ts DESC, c.acct_id
