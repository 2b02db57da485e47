"""Families: the account rows that share a normal account number.

Every policy decides per family, so the central plan shape is

    rows -> partial/final aggregate per family  (map-side combine, skew safe)
         -> join the one-row-per-family facts back onto the rows

instead of a window over `acct_number`. A window would sort a whole family inside one
task, and one corporate number can hold a large share of all rows. A join can be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.functions import is_active, is_closed, norm

FAM = "fam"


def prepare_master(accounts: DataFrame) -> DataFrame:
    """Add the normal family key and the status/type flags used by every rule."""
    return accounts.withColumns(
        {
            FAM: norm("acct_number"),
            "_act": is_active("status"),
            "_clo": is_closed("status"),
            "_main": F.coalesce(F.col("acct_type") == 1, F.lit(False)),
            "_sub": F.coalesce(F.col("acct_type") == 2, F.lit(False)),
        }
    )


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def family_stats(master: DataFrame) -> DataFrame:
    """One row per family (null numbers excluded) with its row counts.

    `master` must come from :func:`prepare_master`.
    """
    m = master.where(F.col(FAM).isNotNull())
    act, clo, main, sub = F.col("_act"), F.col("_clo"), F.col("_main"), F.col("_sub")
    return m.groupBy(FAM).agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count(main).alias("main_rows"),
        _count(sub).alias("sub_rows"),
        _count(act).alias("active_rows"),
        _count(clo).alias("closed_rows"),
        _count(main & act).alias("main_active"),
        _count(main & clo).alias("main_closed"),
        _count(sub & act).alias("sub_active"),
        _count(sub & clo).alias("sub_closed"),
        # lowest-id main and its normal status (struct ordering compares acct_id first)
        F.min(F.when(main, F.struct(F.col("acct_id"), norm("status").alias("st")))).alias("_first_main"),
    )


def requested_numbers(requests: DataFrame) -> DataFrame:
    """Distinct normal, non-null requested numbers, as column `fam`."""
    return requests.select(norm("acct_number").alias(FAM)).where(F.col(FAM).isNotNull()).distinct()


def requested_stats(stats: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Family facts of requested families only (all families when `requests` is None)."""
    if requests is None:
        return stats
    return stats.join(requested_numbers(requests), FAM, "left_semi")


def attach(rows: DataFrame, facts: DataFrame, keys: Sequence[str] = (FAM,), how: str = "inner") -> DataFrame:
    """Join one-row-per-key `facts` onto `rows`.

    A plain equi-join at every size, whose hot keys adaptive execution splits over several
    tasks. It only splits a join whose sides are both shuffled for it. Facts often come from an
    aggregate on the same key, so their key is computed anew, which gives them a shuffle of
    their own; they have one row per key.
    """
    return rows.join(facts.withColumn(keys[0], F.concat(keys[0], F.lit(""))), list(keys), how)


def typed_stats(master: DataFrame) -> DataFrame:
    """Rows per (family, non-null acct_type), as column `typed_rows`."""
    return (
        master.where(F.col(FAM).isNotNull() & F.col("acct_type").isNotNull())
        .groupBy(FAM, "acct_type")
        .agg(F.count(F.lit(1)).alias("typed_rows"))
    )
