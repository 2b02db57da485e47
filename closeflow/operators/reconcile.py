"""Reconciliation and post-condition checks.

Expected counts come from the family facts of the plan; actual counts come from the
change set, i.e. rows this run changed, never rows closed earlier. Most reports are
computed on the one-row-per-family facts and never touch the account rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import is_active
from closeflow.operators import classify as C
from closeflow.operators import close as K
from closeflow.operators.family import FAM, attach, family_stats, prepare_master, requested_stats


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def reconcile_from_audit(audit: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Per family of a set-based run's audit: seven expected counts beside three actual ones.

    Eligible families are those whose action closes (CLOSE_*); actual counts are rows the
    run changed (`change_flag`). Works on the audit as returned by the job or as read
    back from its written folder.
    """
    elig = F.col("action_type").startswith("CLOSE")
    act = is_active("prev_status")
    clo = F.coalesce(F.upper(F.rtrim("prev_status")) == "CLOSED", F.lit(False))
    flag = F.coalesce(F.col("change_flag"), F.lit(False))
    return audit.where(F.col("acct_id").isNotNull()).groupBy("acct_number").agg(
        F.count(F.lit(1)).alias("total_per_acct"),
        F.count_if(F.col("acct_type") == 1).alias("total_main"),
        F.count_if(F.col("acct_type") == 2).alias("total_sub"),
        F.count_if(act).alias("total_active"),
        F.count_if(act & elig).alias("total_active_eligible"),
        F.count_if(clo).alias("total_closed"),
        F.count_if(clo & elig).alias("total_closed_eligible"),
        F.count_if(flag).alias("actual_total_updated"),
        F.count_if(flag & (F.col("acct_type") == 1)).alias("actual_main_updated"),
        F.count_if(flag & (F.col("acct_type") == 2)).alias("actual_sub_updated"),
    ).withColumn("change_ts", ctx.ts())


def reconcile_families(
    accounts: DataFrame, requests: DataFrame | None, ctx: RunContext = RunContext()
) -> DataFrame:
    """Per in-scope family of the set-based close: seven expected counts beside three actual ones."""
    return reconcile_from_audit(K.close_set_based(accounts, requests, ctx, preview=False).audit, ctx)


def compare_counts(expected: DataFrame, changes: DataFrame) -> DataFrame:
    """Per family and, with a null number, for the whole run: rows the plan closes against rows changed."""
    actual = changes.groupBy("family").agg(F.count(F.lit(1)).alias("_closed"))
    counts = expected.join(actual, "family", "left").select(F.col("family").alias("acct_number"), "expected_to_close", _z(F.col("_closed")).alias("actual_closed"))
    total = counts.agg(
        F.lit(None).cast("string").alias("acct_number"), _z(F.sum("expected_to_close")).alias("expected_to_close"), _z(F.sum("actual_closed")).alias("actual_closed")
    )
    return counts.unionByName(total).withColumn("matched", F.col("expected_to_close") == F.col("actual_closed"))


def expected_vs_actual(
    accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext(), override: bool = False
) -> DataFrame:
    """Per family and for the whole run, rows the duplicate-guarded close expected to close
    against rows it changed."""
    run = K.close_dup_guard(accounts, requests, ctx, override=override, preview=False)
    return compare_counts(run.expected, run.changes)


def family_metrics(accounts: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """After the sub-first close: rows, eligible rows, and active or closed rows per family.

    Rows are eligible when their action starts with CLOSE. Counted on the run's audit,
    whose new_status is each row's status after the run.
    """
    audit = K.close_sub_first(accounts, ctx, preview=False).audit
    elig = F.col("action_type").startswith("CLOSE")
    act = is_active("new_status")
    clo = F.coalesce(F.upper(F.rtrim("new_status")) == "CLOSED", F.lit(False))
    return audit.groupBy("acct_number").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(elig).alias("eligible_rows"),
        F.count_if(act).alias("active_rows"),
        F.count_if(elig & act).alias("active_eligible"),
        F.count_if(clo).alias("closed_rows"),
        F.count_if(elig & clo).alias("closed_eligible"),
    )


def run_summary(
    accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext(), override: bool = False
) -> DataFrame:
    """One-row summary of a strict group close run, from the per-group checks."""
    g = C.group_checks(family_stats(prepare_master(accounts)), requests, override)
    ok = F.col("found") & F.col("group_error").isNull()
    closes = F.col("main_active") + F.col("open_subs")
    already = ok & (F.col("main_active") == 0) & (F.col("main_closed") > 0)
    logged = (
        F.when(~F.col("found"), F.lit(1))
        .when(F.col("group_error").isNotNull(), F.col("total_rows"))
        .otherwise(closes + F.when(already, F.lit(1)).otherwise(F.lit(0)))
    )
    return g.agg(
        F.count(F.lit(1)).alias("groups_attempted"),
        F.count_if(ok).alias("groups_succeeded"),
        F.count_if(~ok).alias("groups_failed"),
        F.count_if(F.col("group_error").isNotNull()).alias("error_count"),
        _z(F.sum(F.when(ok, closes).otherwise(F.lit(0)))).alias("rows_closed"),
        F.count_if(already).alias("already_closed"),
        F.count_if(ok & (closes == 0)).alias("skipped_count"),
        _z(F.sum(logged)).alias("rows_logged"),
    ).select(
        "*",
        ctx.ts().alias("run_dt"),
        F.lit(override).alias("override"),
        F.lit(ctx.user).alias("user_id"),
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The master with changed rows replaced by acct_id; every other row passes through."""
    cols = [c for c in changes.columns if c not in ("acct_id", "family", "acct_type")]
    ch = changes.select("acct_id", *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    j = accounts.join(ch, "acct_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = [
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in accounts.columns
    ]
    return j.select(*out)


def apply_reviewed(accounts: DataFrame, reviewed: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Write reviewed closes onto the master by acct_id, skipping stale families.

    `reviewed` holds `acct_id`, `family` (normal number) and `prev_status` as seen at
    review time. A family is applied only when every reviewed row still has that status
    in `accounts` (null-safe); otherwise all its rows stay as they are. Applying the same
    set twice gives the same master: after the first pass the reviewed rows no longer
    hold their old status, so the second pass leaves them as the first one wrote them.
    """
    current = accounts.select("acct_id", F.col("status").alias("_now"))
    checked = reviewed.select("acct_id", "family", "prev_status").join(current, "acct_id", "left")
    stale_rows = ~F.col("prev_status").eqNullSafe(F.col("_now"))
    fam = checked.groupBy(F.col("family").alias(FAM)).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(stale_rows).alias("_stale")
    )
    fresh = fam.where(F.col("_stale") == 0).select(FAM, "total_rows")
    ok = attach(reviewed.select("acct_id", F.col("family").alias(FAM)), fresh)
    changes = ok.select("acct_id", F.lit("CLOSED").alias("status"), ctx.ts().alias("closed_dt"))
    return apply_changes(accounts, changes)


def residual_active(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Post-condition of the matrix close: eligible main or sub rows still active in the applied master."""
    run = K.close_matrix(accounts, requests, ctx)
    after = apply_changes(accounts, run.changes).select("acct_id", "status")
    eligible = run.audit.where((F.col("eligibility") == "ELIGIBLE_CLOSE") & F.col("acct_type").isin(1, 2)).select(
        "acct_number", "acct_id", "acct_type"
    )
    left = eligible.join(after, "acct_id", "inner").where(is_active("status"))
    sub = F.col("acct_type") == 2
    return left.select(
        "acct_number",
        "acct_id",
        "acct_type",
        F.when(sub, "SUB").otherwise("MAIN").alias("kind"),
        F.when(sub, F.lit(50001)).otherwise(F.lit(50002)).cast("int").alias("error_num"),
    )


def rule_coverage(audit: DataFrame, allowed: Sequence[str] = C.REASON_CODES) -> DataFrame:
    """Rows with a missing or unknown reason code, and rows without a status flag."""
    bad_reason = F.col("eligibility_reason").isNull() | ~F.col("eligibility_reason").isin(list(allowed))
    problems = F.array(
        F.when(bad_reason, F.lit("UNKNOWN_REASON")),
        F.when(F.col("status_flag").isNull(), F.lit("NO_STATUS_FLAG")),
    )
    return audit.select(
        "acct_number",
        "acct_id",
        "eligibility_reason",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    ).withColumn("error_num", F.lit(90001).cast("int"))


def key_check(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null and repeated keys per table. `tables` maps a name to (DataFrame, key columns)."""
    out = None
    for name, (df, keys) in tables.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        nulls = (
            df.where(any_null)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 0)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("NULL_KEY").alias("problem"),
                F.lit(None).cast("array<string>").alias("key_value"),
                "row_count",
            )
        )
        dups = (
            df.where(~any_null)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("DUPLICATE").alias("problem"),
                F.array(*[F.col(k).cast("string") for k in keys]).alias("key_value"),
                "row_count",
            )
        )
        part = nulls.unionByName(dups)
        out = part if out is None else out.unionByName(part)
    return out


def policy_comparison(accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """Rows each policy would close per requested family, every policy run alone on the
    unchanged tables.

    All nine policies decide from the same per-family counts, so the comparison is one
    aggregate of the master and the requests: each policy's closed count is an expression
    over the family's counts, and the three run-wide gates are one-row aggregates of the
    same facts. A rejected run or failed gate counts 0 for every family.
    """
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests)
    typed = (
        C.typed_requests(requests)
        .groupBy(FAM)
        .agg(
            F.max(F.col("acct_type") == 1).alias("_req_main"),
            F.max(F.col("acct_type") == 2).alias("_req_sub"),
        )
    )
    f = facts.join(typed, FAM, "left")
    am, as_ = F.col("main_active"), F.col("sub_active")
    m, s_ = F.col("main_rows"), F.col("sub_rows")
    both = am + as_
    other_active = F.col("active_rows") > both
    dup = (am > 1) | (as_ > 1)
    first_main = F.coalesce(F.col("_first_main.st"), F.lit(""))
    group_error = (
        (first_main.isin("CLOSED", "ACTIVE") & (as_ > 0))
        | (F.col("_first_main").isNull() & (s_ > 0))
    )
    batch_block = ((s_ > 0) & (m == 0)) | ((m > 0) & (as_ > 0)) | (
        F.col("total_rows") > F.col("active_rows") + F.col("closed_rows")
    )
    gates = f.agg(
        (F.count_if((am > 0) & other_active) == 0).alias("_set_ok"),
        (F.count_if((am > 0) & ~dup & other_active) == 0).alias("_dup_ok"),
        (F.count_if(batch_block) == 0).alias("_batch_ok"),
    )
    g = f.crossJoin(F.broadcast(gates))
    zero = F.lit(0)

    def when(cond, value):
        return F.when(F.coalesce(cond, F.lit(False)), value).otherwise(zero).cast("bigint")

    return g.select(
        F.col(FAM).alias("acct_number"),
        when(am == 1, both).alias("closed_matrix"),
        when(F.col("_set_ok") & (am > 0), both).alias("closed_set_based"),
        when(F.col("_dup_ok") & (am > 0) & ~dup, both).alias("closed_dup_guard"),
        both.cast("bigint").alias("closed_cascade"),
        (
            when((m == 1) & F.col("_req_main"), am) + when((s_ == 1) & F.col("_req_sub"), as_)
        ).alias("closed_quarantine"),
        when(F.col("total_rows") == 1, both).alias("closed_single_row"),
        (when(m == 1, am) + when((s_ == 1) & (m > 0), as_)).alias("closed_row_flags"),
        when(~group_error, both).alias("closed_strict_groups"),
        when(F.col("_batch_ok"), F.col("active_rows")).alias("closed_strict_batch"),
    )


def policy_comparison_from_runs(
    accounts: DataFrame, requests: DataFrame, ctx: RunContext = RunContext()
) -> DataFrame:
    """Rows each policy would close per requested family, counted from the change sets of
    the nine policies run one by one. Nine plans over the master: used to check
    :func:`policy_comparison`, which needs one."""
    runs = {
        "closed_matrix": K.close_matrix(accounts, requests, ctx),
        "closed_set_based": K.close_set_based(accounts, requests, ctx),
        "closed_dup_guard": K.close_dup_guard(accounts, requests, ctx),
        "closed_cascade": K.close_cascade(accounts, requests, None, ctx),
        "closed_quarantine": K.close_quarantine(accounts, requests, ctx),
        "closed_single_row": K.close_single_row(accounts, requests, ctx),
        "closed_row_flags": K.close_row_flags(accounts, requests, ctx),
        "closed_strict_groups": K.close_strict_groups(accounts, requests, ctx),
        "closed_strict_batch": K.close_strict_batch(accounts, requests, ctx),
    }
    # one union of tagged change sets, one aggregation, then a pivot per policy
    tagged = None
    for name, run in runs.items():
        part = run.changes.select(F.col("family").alias("acct_number"), F.lit(name).alias("_policy"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("acct_number").pivot("_policy", list(runs)).agg(F.count(F.lit(1)))
    base = K.requested_in_master(accounts, requests)
    j = base.join(counts, "acct_number", "left")
    return j.select("acct_number", *[_z(F.col(n)).alias(n) for n in runs])
