"""Closing policies.

Every policy is a pure function of the master, the requests and a :class:`RunContext`.
It returns a :class:`CloseRun`: the audit rows the policy reports, and the change set
(`acct_id` with the new `status` and `closed_dt`) that applying the run writes. The
all-or-nothing rules of the original workflows become decisions taken before anything
is written: a failed family or a failed run simply contributes no changes.

Only rows with normal status ACTIVE ever change, and every close stamps `closed_dt`
with the run time. Where a policy takes `preview`, it is on unless turned off: the audit then
shows the plan, with nothing marked as changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import is_active
from closeflow.operators import classify as C
from closeflow.operators.family import FAM, attach, family_stats, prepare_master, requested_numbers, requested_stats
from closeflow.operators.profile import missing_numbers

GATE_FAIL = "Validation failed: active rows remain"


@dataclass
class CloseRun:
    """Audit rows of a run and the changes it applies (empty when the run fails).

    `gate` is one row with column `_pass`, for policies that are all-or-nothing for the run.
    `faults` has a row for everything that breaks the policy's own rules; the run is only applied
    if there is none. `expected` says per `family` how many rows the plan closes.
    """

    audit: DataFrame
    changes: DataFrame
    gate: DataFrame | None = None
    faults: DataFrame | None = None
    expected: DataFrame | None = None


def _changes(
    df: DataFrame, cond: Column, ctx: RunContext, extra: dict[str, Column] | None = None, family: str = FAM
) -> DataFrame:
    """Change set: `acct_id`, new `status` and `closed_dt` (plus `extra` stamps), with the
    normal family number and the row's type carried along for reconciliation."""
    cols = [
        F.col("acct_id"),
        F.lit("CLOSED").alias("status"),
        ctx.ts().alias("closed_dt"),
        F.col(family).alias("family"),
        F.col("acct_type"),
    ]
    for k, v in (extra or {}).items():
        cols.append(v.alias(k))
    return df.where(cond).select(*cols)


def _one_row_gate(flag_rows: DataFrame) -> DataFrame:
    """One-row DataFrame with column `_pass`: true when `flag_rows` is empty."""
    return flag_rows.agg((F.count(F.lit(1)) == 0).alias("_pass"))


# ---------------------------------------------------------------- matrix


def close_matrix(
    accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext(), active_only: bool = False
) -> CloseRun:
    """Close each ELIGIBLE_CLOSE family of the nine-scenario matrix atomically; audit every row.

    With `active_only`, families are classified on their active rows only
    (:func:`close_active_only`).
    """
    if active_only:
        return close_active_only(accounts, requests, ctx)
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests)
    labels = facts.select(FAM, "total_rows", *C.matrix_labels())
    rows = attach(master, labels)
    eligible = F.col("eligibility") == "ELIGIBLE_CLOSE"
    due = eligible & (F.col("_main") | F.col("_sub")) & F.col("_act")
    audit_rows = rows.select(
        F.lit(ctx.run_id).alias("run_id"),
        F.col(FAM).alias("acct_number"),
        "acct_id",
        "acct_type",
        F.col("status").alias("prev_status"),
        F.when(due, F.lit("CLOSED")).otherwise(F.col("status")).alias("new_status"),
        F.col("closed_dt").alias("prev_closed_dt"),
        F.when(due, ctx.ts()).otherwise(F.col("closed_dt")).alias("new_closed_dt"),
        "eligibility",
        "action_type",
        F.when(eligible, "SUCCESS").otherwise("FAIL").alias("status_flag"),
        F.col("action_type").alias("status_details"),
    )
    missing = missing_numbers(accounts, requests).select(
        F.lit(ctx.run_id).alias("run_id"),
        F.col(FAM).alias("acct_number"),
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(None).cast("int").alias("acct_type"),
        F.lit(None).cast("string").alias("prev_status"),
        F.lit(None).cast("string").alias("new_status"),
        F.lit(None).cast("timestamp_ntz").alias("prev_closed_dt"),
        F.lit(None).cast("timestamp_ntz").alias("new_closed_dt"),
        F.lit("SKIP").alias("eligibility"),
        F.lit("NA").alias("action_type"),
        F.lit("FAIL").alias("status_flag"),
        F.lit("Account not found in system").alias("status_details"),
    )
    return CloseRun(audit_rows.unionByName(missing), _changes(rows, due, ctx))


def close_active_only(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> CloseRun:
    """Close families with exactly one active main, looking at active rows only."""
    rows = C.classify_active_only(accounts, requests)
    eligible = F.col("eligibility") == "ELIGIBLE_CLOSE"
    due = eligible & F.col("acct_type").isin(1, 2)
    audit = rows.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_number",
        "acct_id",
        "acct_type",
        F.col("status").alias("prev_status"),
        F.when(due, F.lit("CLOSED")).otherwise(F.col("status")).alias("new_status"),
        F.col("closed_dt").alias("prev_closed_dt"),
        F.when(due, ctx.ts()).otherwise(F.col("closed_dt")).alias("new_closed_dt"),
        "eligibility",
        "action_type",
        F.when(eligible, "SUCCESS").otherwise("FAIL").alias("status_flag"),
    )
    return CloseRun(audit, _changes(rows, due, ctx, family="acct_number"))


# ---------------------------------------------------------------- reason codes, wide audit


def close_with_reasons(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> CloseRun:
    """Close every active row of ELIGIBLE_CLOSE families; wide audit with expected and actual counts."""
    rows = C.classify_reasons(accounts, requests)
    eligible = F.col("eligibility") == "ELIGIBLE_CLOSE"
    due = eligible & F.col("_act")
    audit = rows.select(
        ctx.ts().alias("run_dt"),
        "acct_number",
        "acct_id",
        "acct_type",
        "prev_status",
        F.when(due, F.lit("CLOSED")).otherwise(F.col("prev_status")).alias("new_status"),
        "eligibility",
        "eligibility_reason",
        "action_type",
        F.when(eligible, F.col("active_rows")).cast("bigint").alias("expected_to_close"),
        # rows changed by this run: the family's active rows, all of which close
        F.when(eligible, F.col("active_rows")).cast("bigint").alias("actual_closed"),
        F.when(eligible, "SUCCESS").otherwise("FAIL").alias("status_flag"),
        F.when(eligible, F.lit("Closed successfully")).otherwise(F.col("eligibility_reason")).alias("status_details"),
    )
    known = F.coalesce(F.col("eligibility_reason").isin(list(C.REASON_CODES)), F.lit(False))
    return CloseRun(audit, _changes(rows, due, ctx, family="acct_number"), faults=audit.where(~known))


# ---------------------------------------------------------------- sub-first over the whole master


def close_sub_first(accounts: DataFrame, ctx: RunContext = RunContext(), preview: bool = True) -> CloseRun:
    """Close active subs, then mains, of every family per the row-action rules."""
    rows = C.classify_row_actions(accounts)
    due = F.col("action_type").isin("CLOSE_SUB", "CLOSE_MAIN") & F.col("_act")
    audit = rows.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        "acct_number",
        "acct_type",
        F.col("status").alias("prev_status"),
        F.when(due, F.lit("CLOSED")).otherwise(F.col("status")).alias("new_status"),
        F.when(due, ctx.ts()).otherwise(F.col("closed_dt")).alias("new_closed_dt"),
        "eligibility_reason",
        "action_type",
        (F.lit(None).cast("string") if preview else F.lit("SUCCESS")).alias("action_status"),
        due.alias("changed"),
    )
    left_open = F.col("action_type").isin("CLOSE_SUB", "CLOSE_MAIN") & is_active("new_status")
    return CloseRun(audit, _changes(rows, due, ctx, family="acct_number"), faults=audit.where(left_open))


# ---------------------------------------------------------------- set-based, whole run atomic


def _set_based_run(
    rows: DataFrame, facts: DataFrame, ctx: RunContext, preview: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    due = F.col("eligible_close") & (F.col("_main") | F.col("_sub")) & F.col("_act")
    # the run fails when an eligible family keeps an active row that is neither main nor sub
    blockers = facts.where(
        F.col("eligible_close") & (F.col("active_rows") > F.col("main_active") + F.col("sub_active"))
    )
    gate = _one_row_gate(blockers)
    g = rows.crossJoin(F.broadcast(gate))
    passed = F.col("_pass")
    flag = F.lit(False) if preview else (passed & due)
    audit = g.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "action_type",
        F.col("status").alias("prev_status"),
        F.when(due, F.lit("CLOSED")).otherwise(F.col("status")).alias("new_status"),
        "eligibility_reason",
        F.when(passed, F.lit(None).cast("string")).otherwise(F.lit(GATE_FAIL)).alias("fail_reason"),
        ctx.ts().alias("change_ts"),
        flag.alias("change_flag"),
    )
    changes = _changes(g, passed & due, ctx)
    return audit, changes, gate


def close_set_based(
    accounts: DataFrame,
    requests: DataFrame | None,
    ctx: RunContext = RunContext(),
    preview: bool = True,
    only: str | None = None,
    also: str | None = None,
) -> CloseRun:
    """Set-based close: eligible families (any active main) close in one all-or-nothing run.

    `requests=None` means no request list: every family with a number is in scope.
    """
    rows, facts = C.set_based_rows(accounts, requests, only=only, also=also)
    return CloseRun(*_set_based_run(rows, facts, ctx, preview))


def set_based_gate(accounts: DataFrame, requests: DataFrame | None) -> DataFrame:
    """One-row DataFrame: `_pass` is true when the set-based run passes its gate."""
    _, facts = C.set_based_rows(accounts, requests)
    return _one_row_gate(
        facts.where(F.col("eligible_close") & (F.col("active_rows") > F.col("main_active") + F.col("sub_active")))
    )


def close_dup_guard(
    accounts: DataFrame,
    requests: DataFrame,
    ctx: RunContext = RunContext(),
    override: bool = False,
    preview: bool = True,
) -> CloseRun:
    """Set-based close that holds duplicate families unless overridden; all-or-nothing for the run."""
    rows, facts = C.set_based_rows(accounts, requests, dup_guard=True, override=override)
    due = F.when(F.col("eligible_close"), F.col("main_active") + F.col("sub_active")).otherwise(F.lit(0)).cast("bigint")
    return CloseRun(*_set_based_run(rows, facts, ctx, preview), expected=facts.select(F.col(FAM).alias("family"), due.alias("expected_to_close")))


# ---------------------------------------------------------------- cascade with hold list


def cascade_results(accounts: DataFrame, requests: DataFrame, hold_list: DataFrame | None) -> DataFrame:
    """Per requested number: staged action, hold outcome, and expected against actual counts."""
    plan = C.classify_cascade(accounts, requests)
    if hold_list is None:
        j = plan.withColumns({"fail_point": F.lit(None).cast("string"), "error_num": F.lit(None).cast("int")})
    else:
        fired = (
            C.isolate_against_plan(plan, hold_list)
            .where(F.col("fail_point").isNotNull())
            .select("acct_number", "fail_point", "error_num")
        )
        j = plan.join(fired, "acct_number", "left")
    code = F.col("action_code")
    closing = code.isin("CLOSE_SUB_THEN_MAIN", "CLOSE_MAIN_ONLY")
    held = F.col("fail_point").isNotNull()
    result = F.when(held, "FAIL").when(closing, "SUCCESS").otherwise(code)
    ok = ~held & closing
    subs_closed_now = F.when(code == "CLOSE_SUB_THEN_MAIN", F.col("sub_active")).otherwise(F.lit(0))
    after_main = F.col("main_closed") + F.col("main_active")
    after_sub = F.col("sub_closed") + subs_closed_now
    after_total = F.col("closed_rows") + F.col("main_active") + subs_closed_now
    return j.select(
        "acct_number",
        "action_code",
        result.alias("result"),
        "fail_point",
        "error_num",
        "expected_main_cnt",
        "expected_sub_cnt",
        "expected_total_cnt",
        F.when(ok, after_main).otherwise(F.lit(0)).cast("bigint").alias("actual_main_cnt"),
        F.when(ok, after_sub).otherwise(F.lit(0)).cast("bigint").alias("actual_sub_cnt"),
        F.when(ok, after_total).otherwise(F.lit(0)).cast("bigint").alias("actual_total_cnt"),
    )


def close_cascade(
    accounts: DataFrame, requests: DataFrame, hold_list: DataFrame | None, ctx: RunContext = RunContext()
) -> CloseRun:
    """Per requested family close active subs then mains; held families change nothing."""
    results = cascade_results(accounts, requests, hold_list)
    master = prepare_master(accounts)
    closing = results.where(F.col("result") == "SUCCESS").select(
        F.col("acct_number").alias(FAM), F.col("action_code"), F.col("expected_total_cnt").alias("total_rows")
    )
    rows = attach(master, closing)
    due = F.col("_act") & (F.col("_main") | (F.col("_sub") & (F.col("action_code") == "CLOSE_SUB_THEN_MAIN")))
    return CloseRun(results, _changes(rows, due, ctx))


def close_requested(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Close all active mains and subs of requested numbers: an audit row for each changed account."""
    master = prepare_master(accounts).where(F.col("_act") & (F.col("_main") | F.col("_sub")))
    return master.join(requested_numbers(requests), FAM, "left_semi").select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        F.col("status").alias("prev_status"),
        F.lit("CLOSED").alias("new_status"),
        F.col("closed_dt").alias("prev_closed_dt"),
        ctx.ts().alias("new_closed_dt"),
        ctx.ts().alias("change_ts"),
    )


# ---------------------------------------------------------------- typed quarantine


def close_quarantine(
    accounts: DataFrame,
    requests: DataFrame,
    ctx: RunContext = RunContext(),
    dup_subs_block_main: bool = False,
) -> CloseRun:
    """Typed close with duplicate quarantine; closes staged CLOSE_SUB and CLOSE_MAIN rows."""
    staged = C.classify_quarantine(accounts, requests)
    code = F.col("action_code")
    closing = code.isin("CLOSE_SUB", "CLOSE_MAIN")
    if dup_subs_block_main:
        blocked_fams = (
            family_stats(prepare_master(accounts))
            .where((F.col("sub_rows") > 1) & (F.col("sub_active") > 0))
            .select(F.col(FAM).alias("acct_number"), F.lit(True).alias("_blocked"), "total_rows")
        )
        staged = attach(
            staged.withColumnRenamed("acct_number", FAM),
            blocked_fams.withColumnRenamed("acct_number", FAM),
            how="left",
        ).withColumnRenamed(FAM, "acct_number")
        blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    else:
        blocked = F.lit(False)
    due = closing & ~blocked
    result = (
        F.when(due, "SUCCESS")
        .when(closing, "FAIL")
        .when(code == "DUPLICATE", "DUPLICATE")
        .otherwise("SKIPPED")
    )
    audit = staged.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        "acct_number",
        "acct_type",
        "action_code",
        F.col("status").alias("prev_status"),
        F.when(due, F.lit("CLOSED")).otherwise(F.col("status")).alias("new_status"),
        F.when(due, ctx.ts()).otherwise(F.col("closed_dt")).alias("new_closed_dt"),
        result.alias("result"),
    )
    return CloseRun(audit, _changes(staged, due, ctx, family="acct_number"))


# ---------------------------------------------------------------- single-row families


def close_single_row(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> CloseRun:
    """Close requested families that consist of exactly one active main or sub row."""
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests).where(F.col("total_rows") == 1).select(FAM, "total_rows")
    rows = attach(master, facts).where((F.col("_main") | F.col("_sub")) & F.col("_act"))
    audit = rows.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        F.col("status").alias("prev_status"),
        F.lit("CLOSED").alias("new_status"),
        F.col("closed_dt").alias("prev_closed_dt"),
        ctx.ts().alias("new_closed_dt"),
        F.when(F.col("_sub"), "SUB_CLOSE").otherwise("MAIN_CLOSE").alias("action_type"),
    )
    return CloseRun(audit, _changes(rows, F.lit(True), ctx))


# ---------------------------------------------------------------- preprocess flags


def close_row_flags(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> CloseRun:
    """Close flagged subs (step 1), then flagged mains (step 2)."""
    flags = C.classify_row_flags(accounts, requests).where(F.col("eligible_to_close"))
    sub = F.col("eligible_sub_to_close")
    audit = flags.select(
        F.lit(ctx.run_id).alias("run_id"),
        "acct_id",
        "acct_number",
        "acct_type",
        F.when(sub, "SUB_CLOSE").otherwise("MAIN_CLOSE").alias("action"),
        F.when(sub, F.lit(1)).otherwise(F.lit(2)).cast("int").alias("step"),
        F.col("status").alias("prev_status"),
        F.lit("CLOSED").alias("new_status"),
        ctx.ts().alias("closed_dt"),
    )
    return CloseRun(audit, _changes(flags, F.lit(True), ctx, family="acct_number"))


# ---------------------------------------------------------------- strict group close


def close_strict_groups(
    accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext(), override: bool = False
) -> CloseRun:
    """Validate each requested family; close passing ones with stamps and log rejected,
    missing, closed and already-closed rows per group."""
    master = prepare_master(accounts)
    groups = C.group_checks(family_stats(master), requests, override).withColumn(
        "group_id", F.md5(F.concat_ws("|", F.lit(ctx.run_id), F.lit(ctx.run_ts), F.col(FAM)))
    )
    ts = ctx.ts()
    found = groups.where(F.col("found")).select(FAM, "group_id", "group_error", "total_rows", "main_active", "main_closed")
    rows = attach(master, found)
    passing = F.col("group_error").isNull()
    due = passing & (F.col("_main") | F.col("_sub")) & F.col("_act")
    rejected_log = rows.where(~passing).select(
        "group_id",
        F.col(FAM).alias("acct_number"),
        "acct_id",
        "acct_type",
        F.col("status").alias("prev_status"),
        F.lit(None).cast("string").alias("new_status"),
        F.col("group_error").alias("action_taken"),
        ts.alias("log_dt"),
    )
    closed_log = rows.where(due).select(
        "group_id",
        F.col(FAM).alias("acct_number"),
        "acct_id",
        "acct_type",
        F.lit("ACTIVE").alias("prev_status"),
        F.lit("CLOSED").alias("new_status"),
        F.lit("Closed").alias("action_taken"),
        ts.alias("log_dt"),
    )
    missing_log = groups.where(~F.col("found")).select(
        "group_id",
        F.col(FAM).alias("acct_number"),
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(None).cast("int").alias("acct_type"),
        F.lit(None).cast("string").alias("prev_status"),
        F.lit(None).cast("string").alias("new_status"),
        F.lit("Skipped - no rows for this account number").alias("action_taken"),
        ts.alias("log_dt"),
    )
    already_log = found.where(passing & (F.col("main_active") == 0) & (F.col("main_closed") > 0)).select(
        "group_id",
        F.col(FAM).alias("acct_number"),
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(1).cast("int").alias("acct_type"),
        F.lit("CLOSED").alias("prev_status"),
        F.lit("CLOSED").alias("new_status"),
        F.lit("No action - already closed").alias("action_taken"),
        ts.alias("log_dt"),
    )
    log = missing_log.unionByName(rejected_log).unionByName(closed_log).unionByName(already_log)
    changes = _changes(
        rows, due, ctx, {"modify_dt": ts, "modify_user": F.lit(ctx.user)}
    )
    return CloseRun(log, changes)


# ---------------------------------------------------------------- strict batch close


BATCH_OK = ("CAN_CLOSE", "ALREADY_CLOSED")


def close_strict_batch(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> CloseRun:
    """Log each requested row's close status; close all CAN_CLOSE rows only if no row blocks the batch."""
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests)
    # a family blocks the batch when any of its rows would get a status other than
    # CAN_CLOSE or ALREADY_CLOSED (orphan subs, open subs, unknown statuses)
    blocking = facts.where(
        ((F.col("sub_rows") > 0) & (F.col("main_rows") == 0))
        | ((F.col("main_rows") > 0) & (F.col("sub_active") > 0))
        | (F.col("total_rows") > F.col("active_rows") + F.col("closed_rows"))
    )
    gate = _one_row_gate(blocking)
    status = C.classify_row_status(accounts, requests).crossJoin(F.broadcast(gate))
    ts = ctx.ts()
    base = status.select(
        "acct_id",
        "acct_number",
        "acct_type",
        F.col("status").alias("old_status"),
        "close_status",
        ts.alias("log_dt"),
        F.lit(ctx.user).alias("user_id"),
        "_pass",
    )
    rollback = base.where(~F.col("_pass")).withColumn("close_status", F.lit("ROLLBACK_ERROR"))
    log = base.unionByName(rollback).drop("_pass")
    changes = _changes(status, F.col("_pass") & (F.col("close_status") == "CAN_CLOSE"), ctx, family="acct_number")
    return CloseRun(log, changes, gate)


def requested_in_master(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct normal requested numbers that have master rows, as `acct_number`."""
    stats = family_stats(prepare_master(accounts)).select(FAM)
    return requested_numbers(requests).join(stats, FAM, "left_semi").withColumnRenamed(FAM, "acct_number")
