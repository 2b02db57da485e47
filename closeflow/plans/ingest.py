"""Landing of close-request CSV files and quarantine of bad master rows, as run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closeflow.context import RunContext
from closeflow.operators.prepare import ingest_close_requests, validate_accounts
from closeflow.plans.store import append_event, attempt_dir
from closeflow.sources.csv import read_quoted_csv
from closeflow.streaming.requests import REQUEST_SCHEMA


def _write_all(spark: SparkSession, base: str, ctx: RunContext, area: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    append_event(spark, base, ctx, "STARTED", {"job": area})
    folder = attempt_dir(base, area, ctx.run_id)
    paths, counts = {}, {}
    try:
        for name, df in frames.items():
            paths[name] = f"{folder}/{name}"
            df.write.mode("errorifexists").parquet(paths[name])
            counts[name] = spark.read.parquet(paths[name]).count()
    except Exception as e:
        append_event(spark, base, ctx, "FAILED", {"error": str(e)})
        raise
    append_event(spark, base, ctx, "SUCCESS", {"paths": paths, "counts": counts})
    return paths


def ingest_request_files(spark: SparkSession, src: str, base: str, ctx: RunContext = RunContext()) -> dict[str, str]:
    """Read close-request CSV files (header, fixed schema, numbers as strings), drop repeated
    file lines, and write a new version of the request stage and the quarantined bad lines.

    Readers take the stage from the latest SUCCESS entry of the ledger, so a new version
    replaces the old one without deleting it.
    """
    lines = read_quoted_csv(spark, src, REQUEST_SCHEMA)
    stage, bad = ingest_close_requests(lines)
    return _write_all(spark, base, ctx, "request_stage", {"stage": stage, "quarantine": bad})


def quarantine_master(spark: SparkSession, accounts: DataFrame, base: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Write the master's rule violations to a run folder and pass the master on unchanged."""
    _write_all(spark, base, ctx, "master_checks", {"problems": validate_accounts(accounts)})
    return accounts
