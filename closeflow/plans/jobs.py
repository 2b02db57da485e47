"""Job entry points: each takes a SparkSession and the folder holding the tables.

These functions read the Parquet tables they need and return the report DataFrame of
one job. Parameters after the folder are optional, and options of the command line. Closing jobs return the rows they report for an
applied run (preview off) without writing anything; applying a run is done by
:mod:`closeflow.plans.publish`. The few jobs whose report is about written data
(`publish_close_run`, `export_audit_csv`) write under the session's shared folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.operators import audit as A
from closeflow.operators import classify as C
from closeflow.operators import close as K
from closeflow.operators import history as H
from closeflow.operators import migrate as MG
from closeflow.operators import prepare as P
from closeflow.operators import profile as PR
from closeflow.operators import reconcile as R
from closeflow.operators import update as U
from closeflow.plans import migrations as MI
from closeflow.plans import versions as V
from closeflow.plans.store import shared_dir
from closeflow.sources import TABLES, read_table

CTX = RunContext()


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _acc_req(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "accounts"), _t(spark, root, "close_requests")


def _migration_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, root, "customer_accounts"), _t(spark, root, "account_map"), _t(spark, root, "new_account_list")


# ---------------------------------------------------------------- scoping and profiles


def scope_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows of requested families, each once, all columns raw."""
    return PR.scope_accounts(*_acc_req(spark, root))


def normalize_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Master and legacy layouts mapped onto one canonical account schema."""
    return PR.normalize_accounts(_t(spark, root, "accounts"), _t(spark, root, "customer_accounts"))


def family_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per family: existence of mains and subs, row counts by type and status."""
    return PR.family_profile(_t(spark, root, "accounts"))


def family_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per family and type (main, sub): count, ordered id list, active and closed counts."""
    return PR.family_summary(_t(spark, root, "accounts"))


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Requested and master numbers matched both ways, with master row counts."""
    return PR.request_coverage(*_acc_req(spark, root))


def missing_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested numbers missing from the master, as skip-and-fail log rows."""
    return PR.missing_requests(*_acc_req(spark, root))


def orphan_subs(spark: SparkSession, root: str) -> DataFrame:
    """Sub rows whose family has no main row."""
    return PR.orphan_subs(_t(spark, root, "accounts"))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the typed, family or active-duplicate rule."""
    return PR.find_duplicates(_t(spark, root, "accounts"))


def family_shape_census(spark: SparkSession, root: str) -> DataFrame:
    """Requested families counted by shape, to choose a policy."""
    return PR.family_shape_census(*_acc_req(spark, root))


# ---------------------------------------------------------------- classification


def classify_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Nine-scenario eligibility per requested family, plus missing numbers."""
    return C.classify_matrix(*_acc_req(spark, root))


def classify_active_only(spark: SparkSession, root: str) -> DataFrame:
    """Eligibility from active rows only: exactly one active main closes the family."""
    return C.classify_active_only(*_acc_req(spark, root)).select(
        "acct_number", "acct_id", "acct_type", "eligibility", "action_type"
    )


def classify_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Reason code, eligibility and action for every family and requested number."""
    return C.classify_reasons(*_acc_req(spark, root)).select(
        "acct_number", "acct_id", "acct_type", "prev_status", "eligibility_reason", "eligibility", "action_type"
    )


def classify_row_actions(spark: SparkSession, root: str) -> DataFrame:
    """Family reason and per-row step over the whole master."""
    return C.classify_row_actions(_t(spark, root, "accounts")).select(
        "acct_id", "acct_number", "acct_type", "status", "eligibility_reason", "action_type"
    )


def classify_set_based(spark: SparkSession, root: str) -> DataFrame:
    """Set-based eligibility (any active main) with action and readable reason."""
    return C.classify_set_based(*_acc_req(spark, root))


def classify_dup_guard(spark: SparkSession, root: str) -> DataFrame:
    """Set-based eligibility holding back families with duplicate active rows."""
    return C.classify_dup_guard(*_acc_req(spark, root))


def classify_cascade(spark: SparkSession, root: str) -> DataFrame:
    """One staged action code per requested number with expected counts."""
    return C.classify_cascade(*_acc_req(spark, root)).select(
        "acct_number",
        "action_code",
        "action_desc",
        "expected_main_cnt",
        "expected_sub_cnt",
        "expected_total_cnt",
        "process_status",
    )


def classify_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate quarantine and typed row actions."""
    return C.classify_quarantine(*_acc_req(spark, root)).select(
        "acct_id", "acct_number", "acct_type", "status", "action_code", "action_desc"
    )


def classify_row_status(spark: SparkSession, root: str) -> DataFrame:
    """Strict close status per requested row."""
    return C.classify_row_status(*_acc_req(spark, root))


def validate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per requested family: main, sub counts and the first group error."""
    return C.validate_groups(*_acc_req(spark, root))


def classify_row_flags(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess flags: duplicates excluded, subs need a main, active mains eligible."""
    return C.classify_row_flags(*_acc_req(spark, root))


def isolate_failures(spark: SparkSession, root: str) -> DataFrame:
    """Hold list applied to the cascade plan: fired holds, fail points, withdrawn rows."""
    return C.isolate_failures(*_acc_req(spark, root), _t(spark, root, "hold_list"))


# ---------------------------------------------------------------- closing jobs


def close_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Matrix close, each eligible family atomically, with the per-row audit."""
    return K.close_matrix(*_acc_req(spark, root), CTX).audit


def close_active_only_job(spark: SparkSession, root: str) -> DataFrame:
    """Active-only close with the per-row audit."""
    return K.close_active_only(*_acc_req(spark, root), CTX).audit


def close_with_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Reason-code close with the wide audit of expected and actual counts."""
    return K.close_with_reasons(*_acc_req(spark, root), CTX).audit


def close_sub_first_job(spark: SparkSession, root: str, preview: bool = False) -> DataFrame:
    """Sub-first close of the whole master, one row per account."""
    return K.close_sub_first(_t(spark, root, "accounts"), CTX, preview=preview).audit


def close_set_based_job(spark: SparkSession, root: str, preview: bool = False) -> DataFrame:
    """Set-based close of the requested families, all-or-nothing for the run."""
    return K.close_set_based(*_acc_req(spark, root), CTX, preview=preview).audit


def close_set_based_all(spark: SparkSession, root: str, preview: bool = False) -> DataFrame:
    """Set-based close with no request list: every family in scope."""
    return K.close_set_based(_t(spark, root, "accounts"), None, CTX, preview=preview).audit


def close_dup_guard_job(spark: SparkSession, root: str, preview: bool = False, override: bool = False) -> DataFrame:
    """Duplicate-guarded set-based close, all-or-nothing for the run."""
    return K.close_dup_guard(*_acc_req(spark, root), CTX, override=override, preview=preview).audit


def close_cascade_job(spark: SparkSession, root: str) -> DataFrame:
    """Cascade close with the hold list: result and counts per requested number."""
    return K.close_cascade(*_acc_req(spark, root), _t(spark, root, "hold_list"), CTX).audit


def close_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed close with duplicate quarantine, one result per staged row."""
    return K.close_quarantine(*_acc_req(spark, root), CTX).audit


def close_single_row_job(spark: SparkSession, root: str) -> DataFrame:
    """Close of requested families made of exactly one active row."""
    return K.close_single_row(*_acc_req(spark, root), CTX).audit


def close_row_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess close: flagged subs (step 1), then flagged mains (step 2)."""
    return K.close_row_flags(*_acc_req(spark, root), CTX).audit


def close_strict_groups_job(spark: SparkSession, root: str, override: bool = False) -> DataFrame:
    """Strict group close: per-group log of rejected, missing, closed and already-closed rows."""
    return K.close_strict_groups(*_acc_req(spark, root), CTX, override=override).audit


def close_strict_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict batch close: status log, and rollback rows when any row blocks the batch."""
    return K.close_strict_batch(*_acc_req(spark, root), CTX).audit


def close_one_family(
    spark: SparkSession, root: str, only: str | None = None, also: str | None = None, preview: bool = False
) -> DataFrame:
    """Set-based close of one requested number (and optionally one more).

    Without `only`, the number is taken from the data: the requested number with the most
    master rows (ties to the smallest number), computed on the cluster.
    """
    accounts, requests = _acc_req(spark, root)
    if only is not None:
        return K.close_set_based(accounts, requests, CTX, only=only, also=also, preview=preview).audit
    pick = (
        PR.request_coverage(accounts, requests)
        .where(F.col("exists_in_stage") & F.col("exists_in_tmp"))
        .orderBy(F.col("total_per_acct").desc(), F.col("acct_number"))
        .limit(1)
        .select(F.col("acct_number").alias("_only"))
    )
    one = requests.join(F.broadcast(pick), F.upper(F.rtrim("acct_number")) == F.col("_only"), "left_semi")
    return K.close_set_based(accounts, one, CTX, preview=preview).audit


# ---------------------------------------------------------------- audit and ledger


def change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before-and-after audit of the applied matrix close, subs before mains.

    The applied master differs from the master only on the run's changed rows, so the
    comparison joins the master with the change set instead of with a full copy of itself.
    """
    accounts, requests = _acc_req(spark, root)
    run = K.close_matrix(accounts, requests, CTX)
    changed = run.changes.select("acct_id", "status", "closed_dt")
    labels = run.audit.where(F.col("acct_id").isNotNull()).select(
        "acct_id", "action_type", F.col("eligibility").alias("reason")
    )
    return A.change_audit(accounts, changed, labels, CTX)


def input_guards(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel audit rows when the set-based close has nothing to work on."""
    return A.input_guards(*_acc_req(spark, root), CTX)


def error_records(spark: SparkSession, root: str) -> DataFrame:
    """Error records for held families and a failed run gate."""
    accounts, requests = _acc_req(spark, root)
    fails = C.isolate_failures(accounts, requests, _t(spark, root, "hold_list"))
    return A.error_records(fails, K.set_based_gate(accounts, requests), CTX)


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every run from the append-only ledger."""
    return A.run_ledger(_t(spark, root, "run_events")).select(
        "run_id", "status", "started_at", "completed_dt", "comments", "restarted"
    )


def recent_audit(spark: SparkSession, root: str, as_of: str | None = None, run_id: str | None = None) -> DataFrame:
    """Audit rows of the five minutes up to a time (the latest change in the log, if none is given), or of one run."""
    log = _t(spark, root, "change_log")
    if as_of is None and run_id is None:  # one value, read first so that the time filter reaches the scan
        as_of = log.agg(F.max("change_ts").cast("string")).first()[0]
    return A.recent_audit(log, as_of=F.lit(as_of).cast("timestamp_ntz"), run_id=run_id)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the changes of successful runs in order."""
    return A.account_history(_t(spark, root, "change_log"), _t(spark, root, "run_events"))


def run_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: ledger state beside the audit rows it left."""
    return A.run_audit_summary(_t(spark, root, "run_events"), _t(spark, root, "change_log"))


def restart_close_run(spark: SparkSession, root: str) -> DataFrame:
    """Runs stopped without finishing, with the partial audit they left."""
    return A.restart_close_run(_t(spark, root, "run_events"), _t(spark, root, "change_log"))


def master_after_runs(spark: SparkSession, root: str) -> DataFrame:
    """Current account status from the master and successful runs' changes."""
    return A.master_after_runs(_t(spark, root, "accounts"), _t(spark, root, "change_log"), _t(spark, root, "run_events"))


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct audit rows by action, by new status and by both."""
    return A.outcome_counts(_t(spark, root, "change_log"))


# ---------------------------------------------------------------- reconciliation and checks


def reconcile_families(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual counts per family of the set-based close."""
    return R.reconcile_families(*_acc_req(spark, root), CTX)


def expected_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual closes of the duplicate-guarded close, per family and run."""
    return R.expected_vs_actual(*_acc_req(spark, root), CTX)


def family_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per family counts after the sub-first close."""
    return R.family_metrics(_t(spark, root, "accounts"), CTX)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the strict group close."""
    return R.run_summary(*_acc_req(spark, root), CTX)


def residual_active(spark: SparkSession, root: str) -> DataFrame:
    """Post-condition: eligible rows still active after the matrix close."""
    return R.residual_active(*_acc_req(spark, root), CTX)


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the wide audit with an unknown reason or no status flag."""
    return R.rule_coverage(K.close_with_reasons(*_acc_req(spark, root), CTX).audit)


def key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated keys of the keyed tables."""
    return R.key_check(
        {
            "accounts": (_t(spark, root, "accounts"), ["acct_id"]),
            "close_requests": (_t(spark, root, "close_requests"), ["batch_file", "line_no"]),
            "customer_links": (_t(spark, root, "customer_links"), ["customer_number"]),
            "account_map": (_t(spark, root, "account_map"), ["legacy_acct"]),
        }
    )


def policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Rows each policy would close per requested family."""
    return R.policy_comparison(*_acc_req(spark, root), CTX)


def validate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows breaking a rule, one row per problem."""
    return P.validate_accounts(_t(spark, root, "accounts"))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of the account tables, measured from the data."""
    return P.profile_columns({name: _t(spark, root, name) for name in TABLES})


def repeated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Numbers named by more than one distinct request line."""
    return P.repeated_requests(_t(spark, root, "close_requests"))


def ingest_close_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request stage: one row per normal number and type over distinct good lines."""
    stage, _ = P.ingest_close_requests(_t(spark, root, "close_requests"))
    return stage


# ---------------------------------------------------------------- migration and update


def classify_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct legacy-to-new mapping classified."""
    return MG.classify_mappings(*_migration_inputs(spark, root))


def migration_to_close(spark: SparkSession, root: str) -> DataFrame:
    """Active legacy rows that migration closes."""
    ca, am, nl = _migration_inputs(spark, root)
    return MG.migration_to_close(MG.classify_mappings(ca, am, nl), ca)


def migration_to_insert(spark: SparkSession, root: str) -> DataFrame:
    """New account rows migration creates."""
    ca, am, nl = _migration_inputs(spark, root)
    return MG.migration_to_insert(MG.classify_mappings(ca, am, nl), ca, CTX)


def migration_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active legacy rows against rows to insert, per valid mapping."""
    return MG.migrate_accounts(*_migration_inputs(spark, root), CTX)["counts"]


def migration_log(spark: SparkSession, root: str) -> DataFrame:
    """Migration diagnostics: unknown legacy numbers, open subs, nothing active, mismatches."""
    return MG.migrate_accounts(*_migration_inputs(spark, root), CTX)["log"]


def migrate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Migration audit with before and after states as JSON."""
    return MG.migrate_accounts(*_migration_inputs(spark, root), CTX)["audit"]


def close_and_open_job(spark: SparkSession, root: str) -> DataFrame:
    """Close mapped legacy accounts, open missing new numbers, backfill listed ones."""
    return MG.close_and_open(*_migration_inputs(spark, root), CTX)


def resolve_map_chains(spark: SparkSession, root: str) -> DataFrame:
    """Mapping chains followed to each legacy number's final number."""
    return MG.resolve_map_chains(_t(spark, root, "account_map"))


def update_preview(spark: SparkSession, root: str) -> DataFrame:
    """Link rows whose account would really change, with old and new values."""
    return U.update_preview(_t(spark, root, "customer_links"), _t(spark, root, "accounts"))


def guarded_link_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual relink counts and whether the update may apply."""
    return U.update_counts(_t(spark, root, "customer_links"), _t(spark, root, "accounts"))


# ---------------------------------------------------------------- jobs that write


def apply_reviewed_changes(spark: SparkSession, root: str) -> DataFrame:
    """The master after applying the reviewed quarantine closes (rows whose result is SUCCESS)."""
    accounts, requests = _acc_req(spark, root)
    audit = K.close_quarantine(accounts, requests, CTX).audit
    reviewed = audit.where(F.col("result") == "SUCCESS").select(
        "acct_id", F.col("acct_number").alias("family"), "prev_status"
    )
    return R.apply_reviewed(accounts, reviewed, CTX)


def publish_close_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the set-based run 'run-1' under the session's shared folder, apart for each folder of tables."""
    from closeflow.plans.publish import publish_close_run as publish
    from closeflow.plans.store import shared_dir

    accounts, requests = _acc_req(spark, root)
    base = f"{shared_dir(spark)}/closeflow/tables-{hashlib.md5(root.encode()).hexdigest()}"
    return publish(spark, accounts, requests, base, CTX)


def export_audit_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the matrix close audit to a new CSV folder under the shared folder and read it back."""
    from closeflow.plans.export import export_csv, read_exported
    from closeflow.plans.store import attempt_dir, shared_dir

    audit = close_matrix_job(spark, root)
    path = f"{attempt_dir(shared_dir(spark) + '/closeflow', 'exports', CTX.run_id)}/audit_csv"
    export_csv(audit, path)
    return read_exported(spark, path, audit.columns)


# ---------------------------------------------------------------- stage and migration views


def stage_progress(spark: SparkSession, root: str) -> DataFrame:
    """Cascade stage table after the run: expected against closed counts with a process status."""
    results = K.cascade_results(*_acc_req(spark, root), _t(spark, root, "hold_list"))
    code, result = F.col("action_code"), F.col("result")
    status = F.when(result == "SUCCESS", "SUCCESS").when(result == "FAIL", "FAIL").otherwise("NO_ACTION")
    details = (
        F.when(result == "SUCCESS", F.lit("Closed"))
        .when(result == "FAIL", F.concat(F.lit("Held at "), F.col("fail_point")))
        .otherwise(code)
    )
    return results.select(
        "acct_number",
        "action_code",
        "expected_main_cnt",
        "expected_sub_cnt",
        "expected_total_cnt",
        "actual_main_cnt",
        "actual_sub_cnt",
        "actual_total_cnt",
        status.alias("process_status"),
        details.alias("process_details"),
        CTX.ts().alias("process_dt"),
    )


def migrated_master(spark: SparkSession, root: str) -> DataFrame:
    """The legacy account table after a committed migration: valid legacy rows closed, new rows appended."""
    ca, am, nl = _migration_inputs(spark, root)
    plan = MG.migrate_accounts(ca, am, nl, CTX)
    valid = plan["classes"].where(F.col("mapping_class") != "LEGACY_NOT_FOUND")
    return MG.migrated_master(ca, valid, plan["inserts"], CTX)


# ---------------------------------------------------------------- consecutive runs on one master


def _new_base(spark: SparkSession, job: str) -> str:
    """A new folder for a job that starts from the given tables, not from what earlier runs left."""
    return f"{shared_dir(spark)}/closeflow/{job}-{uuid.uuid4().hex}"


def close_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Three close runs over the request backlog, oldest requests first, each on the master that the run before left."""
    accounts, requests = _acc_req(spark, root)
    base, report = _new_base(spark, "backlog"), None
    V.first_version(spark, base, accounts)
    ends = ["2025-01-01", "2026-01-01"]
    for run, (since, until) in enumerate(zip([None, *ends], [*ends, None], strict=True), 1):
        loaded = F.col("loaded_at")
        due = requests.where((loaded >= since if since else F.lit(True)) & (loaded < until if until else F.lit(True)))
        ctx = RunContext(f"backlog-{run}", CTX.run_ts, CTX.user)
        before = V.read_version(spark, V.newest(spark, base))
        version = V.run_on_newest(spark, base, ctx, lambda master, due=due, ctx=ctx: K.close_requested(master, due, ctx))
        closed = spark.read.parquet(version.audit).groupBy("acct_number").agg(
            F.count_if(F.col("acct_type") == 1).alias("closed_mains"), F.count_if(F.col("acct_type") == 2).alias("closed_subs")
        )
        plan = C.classify_cascade(before, due).select(F.lit(run).alias("run_no"), "acct_number", "action_code")
        part = plan.join(closed, "acct_number", "left").fillna(0).select("run_no", "acct_number", "action_code", "closed_mains", "closed_subs")
        report = part if report is None else report.union(part)
    return report


def close_rival_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Two runs planned on the same master: the later one is refused, and planned and published again on the newest."""
    accounts, requests = _acc_req(spark, root)
    base = _new_base(spark, "rivals")
    first = V.first_version(spark, base, accounts)
    early = F.col("loaded_at") < "2025-07-01"
    report = None
    for attempt, run in enumerate("ABB", 1):
        start = first if attempt < 3 else V.newest(spark, base)
        ctx = RunContext(f"rival-{run}", CTX.run_ts, CTX.user)
        audit = K.close_requested(V.read_version(spark, start), requests.where(early if run == "A" else ~early), ctx)
        try:
            audit, result = spark.read.parquet(V.publish_changes(spark, base, ctx, start, audit).audit), "PUBLISHED"
        except V.NewerVersion:
            result = "REFUSED"
        part = audit.select(
            F.lit(attempt).alias("attempt"), F.lit(run).alias("run"), F.lit(start.number).alias("started_from"), "acct_id", "acct_number", F.lit(result).alias("result")
        )
        report = part if report is None else report.union(part)
    return report


def close_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole master after closing what the newest day's files request; only the parts with closed accounts are rewritten."""
    accounts, requests = _acc_req(spark, root)
    base = _new_base(spark, "daily")
    V.first_version(spark, base, accounts)
    day = requests.agg(F.max("loaded_at").cast("date").alias("day")).first()["day"]
    due = requests.where(F.col("loaded_at") >= F.lit(day).cast("timestamp_ntz"))
    version = V.run_on_newest(spark, base, CTX, lambda master: K.close_requested(master, due, CTX))
    closed = spark.read.parquet(version.audit).select("acct_id", F.lit(True).alias("closed"))
    return V.read_version(spark, version).join(closed, "acct_id", "left").select(*accounts.columns, F.coalesce("closed", F.lit(False)).alias("closed"))


def undo_close_runs_job(spark: SparkSession, root: str, since: str = "2024-04-01", until: str = "2025-04-01") -> DataFrame:
    """Undo all successful runs started in a period, as a run of its own; accounts changed again since are left alone."""
    accounts, log, events = _t(spark, root, "accounts"), _t(spark, root, "change_log"), _t(spark, root, "run_events")
    base = _new_base(spark, "undo")
    V.first_version(spark, base, accounts)
    path = f"{base}/undone"
    H.undone_closes(accounts, log, events, since, until).write.parquet(path)
    undone = spark.read.parquet(path)
    ctx = RunContext("undo-1", CTX.run_ts, CTX.user)

    def plan(master: DataFrame) -> DataFrame:
        now = master.select("acct_id", "acct_type", F.col("status").alias("prev_status"), F.col("closed_dt").alias("prev_closed_dt"))
        return undone.where("result = 'RESTORED'").join(now, "acct_id").select(
            F.lit(ctx.run_id).alias("run_id"), "acct_id", "acct_number", "acct_type", "prev_status", F.col("restored_status").alias("new_status"),
            "prev_closed_dt", F.col("restored_closed_dt").alias("new_closed_dt"), ctx.ts().alias("change_ts"),
        )

    V.run_on_newest(spark, base, ctx, plan)
    return undone


def migrate_in_waves_job(spark: SparkSession, root: str) -> DataFrame:
    """Three waves of mapping files, oldest first, each migrating the legacy table that the wave before left."""
    accounts, mappings, listed = _migration_inputs(spark, root)
    return MI.migrate_in_waves(spark, _new_base(spark, "waves"), accounts, mappings, listed, ["2025-01-01", "2026-01-01"], CTX)


# ---------------------------------------------------------------- what earlier runs left


def audit_drift(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose master row disagrees with the last change that a successful run audited."""
    return H.audit_drift(_t(spark, root, "accounts"), _t(spark, root, "change_log"), _t(spark, root, "run_events"))


def requests_vs_closes(spark: SparkSession, root: str) -> DataFrame:
    """Per number, its requests beside the closes that successful runs audited."""
    return H.requests_vs_closes(_t(spark, root, "close_requests"), _t(spark, root, "change_log"), _t(spark, root, "run_events"))


def trace_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request line, the runs that took it up and what they closed."""
    return H.trace_requests(*[_t(spark, root, name) for name in ("close_requests", "run_requests", "run_events", "change_log")])


def month_end_status(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by type and status at each month end from 2024 to 2026."""
    return H.month_end_status(_t(spark, root, "accounts"), _t(spark, root, "change_log"), _t(spark, root, "run_events"), "2024-01-01", 36)


def stale_holds(spark: SparkSession, root: str) -> DataFrame:
    """Holds that cannot work as meant."""
    return H.stale_holds(_t(spark, root, "hold_list"), *_acc_req(spark, root))


def close_dup_guard_override(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate-guarded close with duplicates overridden."""
    return close_dup_guard_job(spark, root, override=True)


def close_quarantine_blocking(spark: SparkSession, root: str) -> DataFrame:
    """Typed close in which an active quarantined sub keeps its family from closing."""
    return K.close_quarantine(*_acc_req(spark, root), CTX, dup_subs_block_main=True).audit
