-- two rows per family (mains, subs) with ordered id lists
WITH a AS (SELECT acct_id, upper(rtrim(acct_number)) AS n, acct_type, status, closed_dt, upper(rtrim(status)) AS st FROM accounts WHERE acct_number IS NOT NULL),
fams AS (SELECT DISTINCT n FROM a),
types AS (SELECT * FROM (VALUES (1), (2)) v(acct_type)),
g AS (SELECT n, acct_type, count(*) AS c, string_agg(CAST(acct_id AS VARCHAR), ',' ORDER BY acct_id) AS ids,
        count(*) FILTER (WHERE st = 'ACTIVE') AS ac, count(*) FILTER (WHERE st = 'CLOSED') AS cc
      FROM a WHERE acct_type IN (1, 2) GROUP BY n, acct_type)
SELECT fams.n AS acct_number, CAST(types.acct_type AS INTEGER) AS acct_type, coalesce(g.c, 0) AS row_count,
  coalesce(g.c, 0) > 0 AS type_exists, g.ids AS acct_ids, coalesce(g.ac, 0) AS active_count, coalesce(g.cc, 0) AS closed_count
FROM fams CROSS JOIN types LEFT JOIN g ON g.n = fams.n AND g.acct_type = types.acct_type
