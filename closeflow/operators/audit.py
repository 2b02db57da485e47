"""Audit records, run ledger and views over the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import norm
from closeflow.operators import classify as C
from closeflow.operators.family import FAM, requested_numbers

# ---------------------------------------------------------------- before / after


def change_audit(before: DataFrame, after: DataFrame, labels: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """One row per account whose status or close date differs between two versions of the master.

    `after` may be the whole new master or only its changed rows (`acct_id`, `status`,
    `closed_dt`): rows absent from `after` are unchanged. `labels` gives the family action
    and reason per `acct_id` (columns `acct_id`, `action_type`, `reason`). Subs (step 1)
    sort before mains (step 2).
    """
    b = before.select(
        "acct_id",
        norm("acct_number").alias("acct_number"),
        "acct_type",
        F.col("status").alias("prev_status"),
        F.col("closed_dt").alias("prev_closed_dt"),
    )
    a = after.select("acct_id", F.col("status").alias("new_status"), F.col("closed_dt").alias("new_closed_dt"))
    diff = b.join(a, "acct_id", "inner").where(
        ~F.col("prev_status").eqNullSafe(F.col("new_status")) | ~F.col("prev_closed_dt").eqNullSafe(F.col("new_closed_dt"))
    )
    j = diff.join(labels, "acct_id", "left")
    return j.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        "acct_number",
        "acct_type",
        "prev_status",
        "new_status",
        "prev_closed_dt",
        "new_closed_dt",
        "action_type",
        "reason",
        F.when(F.col("acct_type") == 2, F.lit(1)).otherwise(F.lit(2)).cast("int").alias("step"),
        F.lit(True).alias("change_flag"),
    ).orderBy("acct_number", "step", "acct_id")


# ---------------------------------------------------------------- sentinel rows


def input_guards(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Sentinel audit rows when a set-based close has nothing to work on.

    The cases are decided by one row of counts (requests, master rows, requested families,
    eligible families), read on the driver before any account row is touched: in the usual
    case, where some family is eligible, the guard returns an empty result without joining
    the master at all. Only when no family is eligible are the in-scope rows attached.
    """
    req = requested_numbers(requests)
    _, facts = C.set_based_rows(accounts, requests)
    counts = (
        req.agg(F.count(F.lit(1)).alias("_n_req"))
        .crossJoin(accounts.agg(F.count(F.lit(1)).alias("_n_master")))
        .crossJoin(facts.agg(F.count(F.lit(1)).alias("_n_fam"), F.count_if("eligible_close").alias("_n_elig")))
    )
    case = (
        F.when(F.col("_n_req") == 0, "Stage empty")
        .when(F.col("_n_master") == 0, "TABLE_B_EMPTY")
        .when(F.col("_n_fam") == 0, "No match")
    )
    fail = (
        F.when(F.col("_n_req") == 0, "No close requests to process")
        .when(F.col("_n_master") == 0, "Account master is empty")
        .when(F.col("_n_fam") == 0, "No requested account matches the master")
    )
    ts = ctx.ts()
    sentinel = counts.where(case.isNotNull()).select(
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(None).cast("string").alias("acct_number"),
        F.lit("SKIP").alias("action_type"),
        F.lit(None).cast("string").alias("prev_status"),
        F.lit(None).cast("string").alias("new_status"),
        case.alias("eligibility_reason"),
        fail.alias("fail_reason"),
        ts.alias("change_ts"),
        F.lit(False).alias("change_flag"),
    )
    n = counts.first()  # one row of four counts
    if n["_n_req"] == 0 or n["_n_master"] == 0 or n["_n_fam"] == 0 or n["_n_elig"] > 0:
        return sentinel
    rows, _ = C.set_based_rows(accounts, requests)
    skipped = rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        F.lit("SKIP").alias("action_type"),
        F.col("status").alias("prev_status"),
        F.col("status").alias("new_status"),
        "eligibility_reason",
        F.lit("Not eligible").alias("fail_reason"),
        ts.alias("change_ts"),
        F.lit(False).alias("change_flag"),
    )
    return sentinel.unionByName(skipped)


# ---------------------------------------------------------------- error records

FORCED_MSG = {"SUB": "Forced SUB failure for testing", "MAIN": "Forced MAIN failure for testing"}


def error_records(family_failures: DataFrame, run_gate: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Error records for failed families (hold list) and, when the run gate failed, one run row.

    `family_failures` has `acct_number`, `fail_point`, `error_num`; `run_gate` is a one-row
    DataFrame with boolean `_pass`.
    """
    ts = ctx.ts()
    fam = family_failures.where(F.col("fail_point").isNotNull()).select(
        "acct_number",
        F.lit("FAIL").alias("result"),
        F.col("error_num").cast("int").alias("error_num"),
        F.concat(
            F.lit("Business failure while closing account "),
            F.col("acct_number"),
            F.lit(": "),
            F.when(F.col("fail_point") == "SUB", F.lit(FORCED_MSG["SUB"])).otherwise(F.lit(FORCED_MSG["MAIN"])),
        ).alias("error_msg"),
        ts.alias("error_ts"),
    )
    run = run_gate.where(~F.col("_pass")).select(
        F.lit(None).cast("string").alias("acct_number"),
        F.lit("FAIL_SQL").alias("result"),
        F.lit(None).cast("int").alias("error_num"),
        F.lit("Run rolled back: validation failed, active rows remain").alias("error_msg"),
        ts.alias("error_ts"),
    )
    return fam.unionByName(run)


# ---------------------------------------------------------------- run ledger

def event_rank(event: Column) -> Column:
    return (
        F.when(event == "SUCCESS", F.lit(2))
        .when(event == "FAILED", F.lit(1))
        .when(event == "STARTED", F.lit(0))
        .otherwise(F.lit(-1))
    )


def run_ledger(events: DataFrame) -> DataFrame:
    """Current state of every run from its append-only events.

    The latest event wins; on equal times SUCCESS beats FAILED beats STARTED. Two
    aggregations: first per (run, time, event) for the least comment, then per run for the
    greatest (time, rank) with that comment carried along.
    """
    e = events.select("run_id", "event", "event_ts", "comments")
    per_event = e.groupBy("run_id", "event_ts", "event").agg(F.min("comments").alias("comments"))
    chosen = per_event.groupBy("run_id").agg(
        F.max(F.struct("event_ts", event_rank(F.col("event")).alias("rank"), "event", "comments")).alias("c"),
        F.min(F.when(F.col("event") == "STARTED", F.col("event_ts"))).alias("started_at"),
        F.max(F.when(F.col("event") == "STARTED", F.col("event_ts"))).alias("last_started_at"),
        F.count_if(F.col("event") == "STARTED").alias("starts"),
    )
    status = F.col("c.event")
    return chosen.select(
        "run_id",
        status.alias("status"),
        "started_at",
        F.when(status.isin("SUCCESS", "FAILED"), F.col("c.event_ts")).alias("completed_dt"),
        F.col("c.comments").alias("comments"),
        (F.col("starts") > 1).alias("restarted"),
        "last_started_at",
        "starts",
    )


def successful_runs(events: DataFrame) -> DataFrame:
    """Run ids whose current ledger state is SUCCESS."""
    return run_ledger(events).where(F.col("status") == "SUCCESS").select("run_id")


def restart_close_run(events: DataFrame, change_log: DataFrame) -> DataFrame:
    """Runs whose current state is STARTED, with the partial audit they left."""
    stopped = run_ledger(events).where(F.col("status") == "STARTED").select(
        "run_id", F.col("last_started_at").alias("started_at"), "starts"
    )
    logs = (
        change_log.join(stopped.select("run_id"), "run_id", "left_semi")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("partial_rows"), F.count_distinct("acct_id").alias("partial_accounts"))
    )
    j = stopped.join(logs, "run_id", "left")
    return j.select(
        "run_id",
        "started_at",
        F.col("starts").cast("bigint").alias("starts"),
        F.coalesce("partial_rows", F.lit(0)).cast("bigint").alias("partial_rows"),
        F.coalesce("partial_accounts", F.lit(0)).cast("bigint").alias("partial_accounts"),
    )


def master_after_runs(accounts: DataFrame, change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Current status of every account: the master, overlaid with the latest counted change
    of a successful run."""
    counted = change_log.where(F.col("change_flag")).join(successful_runs(events), "run_id", "left_semi")
    latest = counted.groupBy("acct_id").agg(
        F.max(
            F.struct(
                "change_ts",
                "logged_at",
                "run_id",
                F.col("new_status").alias("s"),
                F.col("new_closed_dt").alias("d"),
            )
        ).alias("g")
    )
    j = accounts.select("acct_id", "acct_number", "status", "closed_dt").join(latest, "acct_id", "left")
    has = F.col("g").isNotNull()
    return j.select(
        "acct_id",
        "acct_number",
        F.when(has, F.col("g.s")).otherwise(F.col("status")).alias("status"),
        F.when(has, F.col("g.d")).otherwise(F.col("closed_dt")).alias("closed_dt"),
        F.col("g.run_id").alias("last_run_id"),
    )


def account_history(change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Per account, the changes of successful runs in order (by change time, log time, run
    id), each once, with before and after status and close date. The ordering window is
    per account, whose history is small whatever the table size."""
    from pyspark.sql import Window

    counted = (
        change_log.where(F.col("change_flag"))
        .join(successful_runs(events), "run_id", "left_semi")
        .select("acct_id", "run_id", "change_ts", "logged_at", "prev_status", "new_status", "prev_closed_dt", "new_closed_dt")
        .distinct()
    )
    order = Window.partitionBy("acct_id").orderBy(
        "change_ts", "logged_at", "run_id", F.col("new_status").asc_nulls_first(), F.col("new_closed_dt").asc_nulls_first(),
        F.col("prev_status").asc_nulls_first(), F.col("prev_closed_dt").asc_nulls_first(),
    )
    return counted.withColumn("seq", F.row_number().over(order).cast("int")).select(
        "acct_id", "seq", "run_id", "change_ts", "prev_status", "new_status", "prev_closed_dt", "new_closed_dt"
    )


def run_audit_summary(events: DataFrame, change_log: DataFrame) -> DataFrame:
    """Per run: its ledger state beside the audit it left (distinct rows, changed rows,
    accounts, rows logged more than a day after the change). Runs that failed or never
    finished but left changed rows stand out; runs with audit rows and no ledger entry get
    a null status."""
    rows = (
        change_log.distinct()
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("audit_rows"),
            F.count_if(F.col("change_flag")).alias("changed_rows"),
            F.count_distinct("acct_id").alias("accounts"),
            F.count_if(F.col("logged_at") > F.timestamp_add("DAY", F.lit(1), F.col("change_ts"))).alias("late_rows"),
        )
    )
    ledger = run_ledger(events).select("run_id", "status", "started_at", "completed_dt")
    j = ledger.join(rows, "run_id", "full_outer")
    return j.select(
        "run_id",
        "status",
        "started_at",
        "completed_dt",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("audit_rows", "changed_rows", "accounts", "late_rows")],
    )


# ---------------------------------------------------------------- log views

LOG_COLUMNS = [
    "run_id",
    "acct_id",
    "acct_number",
    "acct_type",
    "action_type",
    "prev_status",
    "new_status",
    "prev_closed_dt",
    "new_closed_dt",
    "change_flag",
    "change_ts",
    "logged_at",
]


def recent_audit(
    log: DataFrame,
    as_of: Column | str | None = None,
    minutes: int = 5,
    run_id: str | None = None,
) -> DataFrame:
    """Audit rows of the last `minutes` up to `as_of` (newest first), or all rows of `run_id`."""
    if run_id is not None:
        out = log.where(F.col("run_id") == run_id)
    else:
        if as_of is None:
            raise ValueError("recent_audit needs as_of or run_id")
        t = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
        lo = F.timestamp_add("MINUTE", F.lit(-minutes), t)
        out = log.where((F.col("change_ts") >= lo) & (F.col("change_ts") <= t))
    return out.select(*LOG_COLUMNS).orderBy(F.col("change_ts").desc(), F.col("acct_id").asc())


def outcome_counts(log: DataFrame) -> DataFrame:
    """Distinct log rows counted by action type, by new status, and by both (one Expand, one shuffle)."""
    d = log.distinct()
    g = d.groupingSets(
        [["action_type"], ["new_status"], ["action_type", "new_status"]], "action_type", "new_status"
    ).agg(F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid"))
    kind = F.when(F.col("_gid") == 1, "action").when(F.col("_gid") == 2, "status").otherwise("both")
    return g.select(kind.alias("group_kind"), "action_type", "new_status", F.col("row_count").cast("bigint"))
