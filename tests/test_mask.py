"""Masking keeps lengths and row count, writes digits only, and does not depend on splitting."""

import os

from pyspark.sql import functions as F

from closeflow.plans.mask import mask_csv
from closeflow.sources.csv import write_quoted_csv


def _extract(spark, path, parts):
    # made-up customer lines, with an empty name, a null address, accents and a repeated row
    rows = [
        ("LG0001", "MAIN", "Zoë Ångström", "1 Elm St", "2020-01-01"),
        ("LG0002", "sub ", "", None, "2020-01-02"),
        ("LG0003", None, "李 小龍", "Flat 2, \"The Row\"", "2020-01-03"),
        ("LG0003", None, "李 小龍", "Flat 2, \"The Row\"", "2020-01-03"),
    ]
    df = spark.createDataFrame(rows, "account_number string, account_type string, customer_name string, address string, open_date string")
    write_quoted_csv(df.repartition(parts), path)
    return rows


def _read(spark, path):
    return spark.read.option("header", True).option("escape", '"').csv(path)


def test_mask_keeps_lengths_and_rows(spark, scratch):
    src, dst = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = _extract(spark, src, 1)
    cols = mask_csv(spark, src, dst, seed=11)
    assert cols == ["account_number", "account_type", "customer_name", "address"]
    out = _read(spark, dst)
    assert out.columns == cols
    got = out.collect()
    assert len(got) == len(rows)
    want_lengths = sorted(tuple(len(v or "") for v in r[:4]) for r in rows)
    got_lengths = sorted(tuple(len(v or "") for v in r) for r in got)
    assert got_lengths == want_lengths
    assert all(all(c.isdigit() for c in (v or "")) for r in got for v in r)


def test_mask_depends_on_rows_and_seed_only(spark, scratch):
    def masked(name, files, seed):
        src, dst = os.path.join(scratch, name), os.path.join(scratch, f"{name}_out")
        _extract(spark, src, files)
        mask_csv(spark, src, dst, seed=seed)
        return sorted(map(tuple, _read(spark, dst).collect()), key=str)

    one = masked("one", 1, 5)
    assert one == masked("five", 5, 5)
    assert one != masked("other_seed", 1, 6)
