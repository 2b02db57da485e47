-- expected (pairs per customer number) against actual change counts
WITH src AS (SELECT DISTINCT upper(rtrim(acct_number)) AS n FROM accounts WHERE acct_number IS NOT NULL),
st AS (SELECT l.*, upper(rtrim(customer_number)) AS k,
    CASE WHEN upper(rtrim(customer_number)) IN (SELECT n FROM src) THEN upper(rtrim(customer_number)) ELSE acct END AS staged
  FROM customer_links l),
e AS (SELECT count(*) AS c FROM st t JOIN st s ON t.k = s.k
      WHERE (t.acct IS NULL) <> (s.staged IS NULL) OR upper(rtrim(t.acct)) <> upper(rtrim(s.staged))),
x AS (SELECT count(*) AS c FROM st WHERE (acct IS NULL) <> (staged IS NULL) OR upper(rtrim(acct)) <> upper(rtrim(staged)))
SELECT e.c AS expected_count, x.c AS actual_count, e.c = x.c AS applied FROM e, x
