"""Closing in a master whose systems write the status in words of their own.

Rules decide by what a status means. What a close writes follows the wording of the row.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import ACTIVE, CLOSED, norm
from closeflow.operators import classify as C
from closeflow.operators.family import FAM, attach, family_stats, prepare_master


class StatusWords(NamedTuple):
    """Words for active, each with what such a row says once closed, and further words for closed.

    Words are in normal form. Statuses in other words mean neither.
    """

    active: Mapping[str, str] = {ACTIVE: CLOSED}
    closed: tuple[str, ...] = ()


def meaning(status: str | Column, words: StatusWords) -> Column:
    """ACTIVE or CLOSED for the words that mean it; any other status as it is."""
    is_closed = norm(status).isin(CLOSED, *words.active.values(), *words.closed)
    return F.when(norm(status).isin(*words.active), ACTIVE).when(is_closed, CLOSED).otherwise(F.col(status) if isinstance(status, str) else status)


def close_coded(accounts: DataFrame, requests: DataFrame, words: StatusWords, ctx: RunContext = RunContext()) -> DataFrame:
    """Close the active mains and subs of requested families that pass the group checks, each in its row's wording.

    Returns every row of a requested family with its status and close date before and after, the
    family's first error, and whether the row closes.
    """
    master = prepare_master(accounts.withColumn("_written", F.col("status")).withColumn("status", meaning("status", words)))
    rows = attach(master, C.group_checks(family_stats(master), requests).select(FAM, "group_error"))
    due = F.col("group_error").isNull() & F.col("_act") & (F.col("_main") | F.col("_sub"))
    closing = F.coalesce(*[F.when(norm("_written") == word, F.lit(after)) for word, after in words.active.items()])
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        F.col("_written").alias("prev_status"),
        F.when(due, closing).otherwise(F.col("_written")).alias("new_status"),
        "group_error",
        due.alias("closed"),
        F.col("closed_dt").alias("prev_closed_dt"),
        F.when(due, ctx.ts()).otherwise(F.col("closed_dt")).alias("new_closed_dt"),
    )
