"""Guarded relink of customers to account numbers.

The update is applied only when the expected change count equals the actual one. The
expected count is the number of (target row, staged row) pairs with the same customer
number whose values differ, so a customer number held by several rows inflates it. The
pairs are counted from per-group value counts and never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.functions import norm


def _differs(a: Column, b: Column) -> Column:
    """Exactly one side null, or different normal forms."""
    return (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & (norm(a) != norm(b)))


def _relinked(links: DataFrame, accounts: DataFrame) -> DataFrame:
    source = accounts.select(norm("acct_number").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    j = links.withColumn("_key", norm("customer_number")).join(
        source.withColumn("_src", F.lit(True)), "_key", "left"
    )
    is_src = F.coalesce(F.col("_src"), F.lit(False))
    return j.withColumn("_is_src", is_src).withColumn(
        "_staged", F.when(is_src, F.col("_key")).otherwise(F.col("acct"))
    )


def update_preview(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Target rows whose linked account would really change, with old and new values."""
    r = _relinked(links, accounts)
    return r.where(F.col("_is_src") & _differs(F.col("acct"), F.col("_staged"))).select(
        "customer_number", F.col("acct").alias("old_acct"), F.col("_staged").alias("new_acct")
    )


def update_counts(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: expected and actual change counts and whether the update may be applied."""
    r = _relinked(links, accounts)
    # per customer number: for source numbers every staged value is the same normal
    # number, so expected = group size x rows that differ from it; otherwise staged rows
    # are the rows themselves, and pairs that differ = n^2 - sum over value classes of c^2
    value_class = F.when(F.col("acct").isNull(), F.lit(None)).otherwise(norm("acct"))
    classes = r.groupBy("_key", "_is_src", value_class.alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(_differs(F.col("acct"), F.col("_staged"))).alias("_diff"),
    )
    groups = classes.groupBy("_key", "_is_src").agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col("_c") * F.col("_c")).alias("_sq"),
        F.sum("_diff").alias("_diff"),
    )
    expected = F.when(F.col("_is_src"), F.col("_n") * F.col("_diff")).otherwise(F.col("_n") * F.col("_n") - F.col("_sq"))
    actual = F.when(F.col("_is_src"), F.col("_diff")).otherwise(F.lit(0))
    totals = groups.agg(
        F.coalesce(F.sum(expected), F.lit(0)).cast("bigint").alias("expected_count"),
        F.coalesce(F.sum(actual), F.lit(0)).cast("bigint").alias("actual_count"),
    )
    return totals.withColumn("applied", F.col("expected_count") == F.col("actual_count"))


def updated_links(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """The link table with relinked values written (to be used only when the gate passes)."""
    r = _relinked(links, accounts)
    return r.select(
        "customer_number",
        F.when(F.col("_is_src") & _differs(F.col("acct"), F.col("_staged")), F.col("_staged"))
        .otherwise(F.col("acct"))
        .alias("acct"),
        "updated_at",
    )
