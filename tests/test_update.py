"""Guarded relink: the pair-free expected count equals a brute-force pair count."""

from datetime import datetime

from pyspark.sql import functions as F

from closeflow.operators import update as U
from tests.families import accounts


def _norm(v):
    return None if v is None else v.rstrip(" ").upper()


def _differs(a, b):
    if (a is None) != (b is None):
        return True
    return a is not None and _norm(a) != _norm(b)


def test_expected_count_matches_pairs(spark):
    t = datetime(2024, 1, 1)
    # made-up links: repeated customer numbers, case and blank variants, nulls
    links = spark.createDataFrame(
        [
            ("G1", "OLDG1", t),
            ("G1", None, t),
            ("g2 ", "G2", t),
            ("CU0001", "X1", t),
            ("CU0001", "x1 ", t),
            ("CU0001", None, t),
            ("G3", "g3", t),
            ("G3", "OLD", t),
            ("G3", "OLD", t),
        ],
        "customer_number string, acct string, updated_at timestamp_ntz",
    )
    acc = accounts(spark)
    source = {_norm(r.acct_number) for r in acc.collect() if r.acct_number is not None}
    rows = links.collect()
    staged = [(_norm(r.customer_number), _norm(r.customer_number) if _norm(r.customer_number) in source else r.acct) for r in rows]
    expected = sum(
        1 for t_row in rows for (k, s_val) in staged if k == _norm(t_row.customer_number) and _differs(t_row.acct, s_val)
    )
    actual = sum(1 for r, (_, s_val) in zip(rows, staged) if _differs(r.acct, s_val))
    got = U.update_counts(links, acc).first()
    assert (got.expected_count, got.actual_count, got.applied) == (expected, actual, expected == actual)
    preview = U.update_preview(links, acc)
    assert preview.count() == actual
    assert preview.where(F.col("new_acct") != F.upper(F.rtrim("customer_number"))).count() == 0
