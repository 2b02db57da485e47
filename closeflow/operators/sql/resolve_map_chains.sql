-- mapping chains followed to their final number
WITH RECURSIVE edges AS (SELECT DISTINCT upper(rtrim(legacy_acct)) AS l, upper(rtrim(new_acct)) AS nw FROM account_map
    WHERE legacy_acct IS NOT NULL AND new_acct IS NOT NULL AND upper(rtrim(new_acct)) <> ''),
outd AS (SELECT l, count(*) AS deg, min(nw) AS nxt FROM edges GROUP BY l),
starts AS (SELECT DISTINCT upper(rtrim(legacy_acct)) AS s FROM account_map WHERE legacy_acct IS NOT NULL),
walk(s, cur, hops, path) AS (
  SELECT s, s, 0, [s] FROM starts
  UNION ALL
  SELECT w.s, o.nxt, w.hops + 1, list_append(w.path, o.nxt) FROM walk w JOIN outd o ON o.l = w.cur
  WHERE o.deg = 1 AND NOT list_contains(w.path, o.nxt))
SELECT w.s AS legacy_acct, w.cur AS final_acct, CAST(w.hops AS INTEGER) AS hops,
  CASE WHEN o.l IS NULL THEN 'RESOLVED' WHEN o.deg >= 2 THEN 'AMBIGUOUS' ELSE 'CYCLE' END AS outcome
FROM walk w LEFT JOIN outd o ON o.l = w.cur
WHERE o.l IS NULL OR o.deg >= 2 OR list_contains(w.path, o.nxt)
