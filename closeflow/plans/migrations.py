"""Migration of the legacy account table in consecutive waves.

Every wave reads the version of the table that the wave before it published, and publishes its
closes and new accounts together as the next version. A wave that fails is recorded in the
ledger and leaves the table as it was; called again, the job goes on from the first wave that
has not been published.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import norm
from closeflow.operators import migrate as M
from closeflow.plans import versions as V

#: Legacy rows have no id. Those without a number never migrate, so their holder's name places them.
BY_NUMBER = ("account_number", "customer_name")


def after_wave(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """Legacy accounts after a wave: audited numbers closed, audited new accounts appended."""
    is_new = F.col("new_acct").isNotNull()
    closed = audit.where(~is_new).groupBy("legacy_acct").agg(F.first("close_date").alias("_ts"))
    rows = accounts.join(closed, F.col("legacy_acct") == norm("account_number"), "left")
    hit = F.col("_ts").isNotNull() & F.col("close_date").isNull()
    kept = rows.withColumns({"status": F.when(hit, "CLOSED").otherwise(F.col("status")), "close_date": F.when(hit, F.col("_ts")).otherwise(F.col("close_date"))})
    return kept.select(*M.LEGACY_COLUMNS).unionByName(audit.where(is_new).select(*M.LEGACY_COLUMNS))


def migrate_in_waves(
    spark: SparkSession, base: str, accounts: DataFrame, mappings: DataFrame, listed: DataFrame, ends: Sequence[str], ctx: RunContext
) -> DataFrame:
    """Migrate in waves of mappings, cut at the times `ends` of mapped_at, on the table under `base`.

    `accounts` is only read if `base` has no table yet. Returns a row for each wave and mapping,
    with its class and the rows closed and appended.
    """
    V.first_version(spark, base, accounts.select(*M.LEGACY_COLUMNS), by=BY_NUMBER)
    reports = []
    for wave, (since, until) in enumerate(zip([None, *ends], [*ends, None], strict=True), 1):
        mapped = F.col("mapped_at")
        own = mappings.where((mapped >= since if since else F.lit(True)) & (mapped < until if until else F.lit(True)))
        run = replace(ctx, run_id=f"{ctx.run_id}-wave-{wave}")
        done = V.published(spark, base, run.run_id)
        start = V.version(spark, base, done.started_from) if done else V.newest(spark, base)
        before = V.read_version(spark, start)
        facts = M.mapping_facts(before, own, listed).checkpoint()
        done = done or V.publish_changes(spark, base, run, start, M.wave_audit(facts, before, run), after_wave, BY_NUMBER)
        report = M.wave_report(facts, spark.read.parquet(done.audit))
        reports.append(report.select(F.lit(wave).alias("wave"), "legacy_acct", "new_acct", "mapping_class", "closed_rows", "inserted_rows"))
    return reduce(DataFrame.union, reports)
