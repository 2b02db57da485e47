"""Applying and publishing close runs.

A run is recorded in the ledger as STARTED, writes its datasets into a fresh attempt
folder, and is marked SUCCESS (with the folders it wrote) only after every write
finished, or FAILED. A preview writes nothing at all. Publishing a run id that already
succeeded is a no-op that returns the recorded datasets.

Written datasets also cut the lineage: the reconciliation and the new master are
derived from the audit as read back from its folder, not from the plan again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from closeflow.context import RunContext
from closeflow.operators import close as K
from closeflow.operators import reconcile as R
from closeflow.operators.audit import input_guards
from closeflow.plans.store import append_event, attempt_dir, current_table, run_state

PUBLISHED_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("dataset", StringType(), False),
        StructField("path", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("ledger_status", StringType(), False),
    ]
)


def _result(spark: SparkSession, ctx: RunContext, datasets: dict[str, tuple[str, int]], status: str) -> DataFrame:
    rows = [(ctx.run_id, name, path, int(n), status) for name, (path, n) in datasets.items()]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _changes_from_audit(audit: DataFrame, ctx: RunContext) -> DataFrame:
    return audit.where(F.col("change_flag")).select(
        "acct_id", F.lit("CLOSED").alias("status"), ctx.ts().alias("closed_dt")
    )


def publish_close_run(
    spark: SparkSession,
    accounts: DataFrame,
    requests: DataFrame | None,
    base: str,
    ctx: RunContext = RunContext(),
) -> DataFrame:
    """Publish a set-based close: audit and reconciliation always, the new master only when
    the run passes its gate, then SUCCESS or FAILED in the ledger. The run starts from the
    master that the last successful run under `base` left; `accounts` is the first one.

    Returns one row per dataset written: run_id, dataset, path, row_count, ledger_status.
    """
    state, info = run_state(spark, base, ctx.run_id)
    if state in ("SUCCESS", "FAILED") and "datasets" in info:
        # the run was published to the end (passed or failed its gate): nothing new to write
        return _result(spark, ctx, {k: tuple(v) for k, v in info["datasets"].items()}, state)
    accounts = current_table(spark, base, "accounts", accounts)
    append_event(spark, base, ctx, "STARTED", {"job": "close_set_based", "mode": "apply"})
    folder = attempt_dir(base, "runs", ctx.run_id)
    datasets: dict[str, tuple[str, int]] = {}
    try:
        run = K.close_set_based(accounts, requests, ctx, preview=False)
        audit_path = f"{folder}/audit"
        guards = input_guards(accounts, requests, ctx) if requests is not None else None
        if guards is not None and not guards.isEmpty():  # nothing to close: say why, and leave the master as it is
            datasets["audit"] = (audit_path, _write(guards, audit_path))
            append_event(spark, base, ctx, "SUCCESS", {"datasets": datasets, "paths": {"audit": audit_path}})
            return _result(spark, ctx, datasets, "SUCCESS")
        datasets["audit"] = (audit_path, _write(run.audit, audit_path))
        audit = spark.read.parquet(audit_path)
        recon_path = f"{folder}/reconciliation"
        datasets["reconciliation"] = (recon_path, _write(R.reconcile_from_audit(audit, ctx), recon_path))
        # one-row gate: the run failed when any audit row carries a fail reason
        passed = audit.where(F.col("fail_reason").isNotNull()).limit(1).count() == 0
        if passed:
            master_path = f"{folder}/accounts"
            new_master = R.apply_changes(accounts, _changes_from_audit(audit, ctx))
            datasets["accounts"] = (master_path, _write(new_master, master_path))
        status = "SUCCESS" if passed else "FAILED"
    except Exception as e:
        append_event(spark, base, ctx, "FAILED", {"error": str(e)})
        raise
    append_event(
        spark,
        base,
        ctx,
        status,
        {"datasets": datasets, "paths": {k: v[0] for k, v in datasets.items()}},
    )
    return _result(spark, ctx, datasets, status)


def apply_close_run(
    spark: SparkSession,
    accounts: DataFrame,
    run: K.CloseRun,
    base: str,
    ctx: RunContext = RunContext(),
    preview: bool = True,
    stage: DataFrame | None = None,
    faults: DataFrame | None = None,
) -> dict[str, str]:
    """Apply any policy's run: write its audit and the new master (changed rows replaced by
    acct_id), with ledger events around the writes. A preview writes nothing and returns {}.

    The master is only written if the run passes its gate, and neither the run's own `faults` nor
    those given here have a row (for example rows that `residual_active` reports). Otherwise the audit is written and
    the run is recorded as FAILED. The audit follows the master, so it tells of no close that
    did not happen.

    `stage` (for example the cascade plan with every family PENDING) is written first, so
    the run's plan is on record before any change. A run id whose current state is SUCCESS
    is not applied again.
    """
    if preview:
        return {}
    state, info = run_state(spark, base, ctx.run_id)
    if state == "SUCCESS":
        return info.get("paths", {})
    append_event(spark, base, ctx, "STARTED", {"mode": "apply"})
    folder = attempt_dir(base, "runs", ctx.run_id)
    paths = {"audit": f"{folder}/audit", "changes": f"{folder}/changes", "accounts": f"{folder}/accounts"}
    try:
        counts = {}
        if stage is not None:
            paths["stage"] = f"{folder}/stage"
            counts["stage"] = _write(stage, paths["stage"])
        passed = (run.gate is None or run.gate.first()["_pass"]) and all(f is None or f.isEmpty() for f in (run.faults, faults))
        if not passed:
            paths = {k: v for k, v in paths.items() if k in ("audit", "stage")}
            counts["audit"] = _write(run.audit, paths["audit"])
            append_event(spark, base, ctx, "FAILED", {"error": "the run did not pass its checks", "paths": paths, "counts": counts})
            return paths
        counts["changes"] = _write(run.changes, paths["changes"])
        changes = spark.read.parquet(paths["changes"]).drop("family", "acct_type")
        counts["accounts"] = _write(R.apply_changes(accounts, changes), paths["accounts"])
        counts["audit"] = _write(run.audit, paths["audit"])
        if run.expected is not None:
            paths["expected_vs_actual"] = f"{folder}/expected_vs_actual"
            counts["expected_vs_actual"] = _write(R.compare_counts(run.expected, spark.read.parquet(paths["changes"])), paths["expected_vs_actual"])
    except Exception as e:
        append_event(spark, base, ctx, "FAILED", {"error": str(e)})
        raise
    append_event(spark, base, ctx, "SUCCESS", {"paths": paths, "counts": counts})
    return paths


def publish_reviewed(
    spark: SparkSession, accounts: DataFrame, reviewed: DataFrame, base: str, ctx: RunContext = RunContext()
) -> str:
    """Write the master with reviewed changes applied into a new run folder, then mark SUCCESS.
    It starts from the master that the last successful run left, else from `accounts`."""
    accounts = current_table(spark, base, "accounts", accounts)
    append_event(spark, base, ctx, "STARTED", {"mode": "apply_reviewed"})
    path = f"{attempt_dir(base, 'runs', ctx.run_id)}/accounts"
    try:
        n = _write(R.apply_reviewed(accounts, reviewed, ctx), path)
    except Exception as e:
        append_event(spark, base, ctx, "FAILED", {"error": str(e)})
        raise
    append_event(spark, base, ctx, "SUCCESS", {"paths": {"accounts": path}, "counts": {"accounts": n}})
    return path


def _write_run(spark: SparkSession, base: str, ctx: RunContext, job: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write all `frames` into one new attempt folder between STARTED and SUCCESS; on an
    error record FAILED with the message and re-raise (nothing is marked readable)."""
    append_event(spark, base, ctx, "STARTED", {"job": job})
    folder = attempt_dir(base, "runs", ctx.run_id)
    paths, counts = {}, {}
    try:
        for name, df in frames.items():
            paths[name] = f"{folder}/{name}"
            counts[name] = _write(df, paths[name])
    except Exception as e:
        append_event(spark, base, ctx, "FAILED", {"job": job, "error": str(e)})
        raise
    append_event(spark, base, ctx, "SUCCESS", {"job": job, "paths": paths, "counts": counts})
    return paths


def publish_migration(
    spark: SparkSession,
    customer_accounts: DataFrame,
    account_map: DataFrame,
    new_account_list: DataFrame,
    base: str,
    ctx: RunContext = RunContext(),
    commit: bool = False,
) -> dict[str, DataFrame] | dict[str, str]:
    """Migration: without `commit`, return the preview DataFrames and write nothing. With it,
    write the migrated legacy table (closes and inserts together), the audit and the
    diagnostic log in one run folder, then mark SUCCESS; an error is recorded as FAILED
    and no new table becomes readable."""
    from closeflow.operators import migrate as MG

    plan = MG.migrate_accounts(customer_accounts, account_map, new_account_list, ctx)
    if not commit:
        return plan
    valid = plan["classes"].where(F.col("mapping_class") != "LEGACY_NOT_FOUND")
    frames = {
        "customer_accounts": MG.migrated_master(customer_accounts, valid, plan["inserts"], ctx),
        "audit": plan["audit"],
        "log": plan["log"],
        "counts": plan["counts"],
    }
    return _write_run(spark, base, ctx, "migrate_accounts", frames)


def publish_close_and_open(
    spark: SparkSession,
    customer_accounts: DataFrame,
    account_map: DataFrame,
    new_account_list: DataFrame,
    base: str,
    ctx: RunContext = RunContext(),
) -> dict[str, str]:
    """Close mapped legacy accounts, open new numbers and backfill listed ones, written
    together with the audit under the run id."""
    from closeflow.operators import migrate as MG

    audit = MG.close_and_open(customer_accounts, account_map, new_account_list, ctx)
    frames = {"customer_accounts": MG.close_and_open_master(customer_accounts, audit, ctx), "audit": audit}
    return _write_run(spark, base, ctx, "close_and_open", frames)


def publish_link_update(
    spark: SparkSession,
    links: DataFrame,
    accounts: DataFrame,
    base: str,
    ctx: RunContext = RunContext(),
    preview: bool = True,
) -> tuple[bool, DataFrame]:
    """Guarded relink: the preview lists the changes and writes nothing; otherwise the
    one-row count gate decides, and the updated link table is written only when the
    expected count equals the actual one. Returns (applied, preview rows)."""
    from closeflow.operators import update as U

    changes = U.update_preview(links, accounts)
    if preview:
        return False, changes
    applied = bool(U.update_counts(links, accounts).select("applied").first()[0])
    if applied:
        _write_run(spark, base, ctx, "link_update", {"customer_links": U.updated_links(links, accounts), "changes": changes})
    return applied, changes
