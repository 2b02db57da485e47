"""Classification rule sets.

Each rule set labels families from their counts (`am`/`as` are active mains and subs,
`m`/`s` all mains and subs). Labels are computed once per family on the aggregated
facts and then attached to the member rows, so no rule ever needs a window over a
whole family. Rules are ordered and the first match wins, as `F.when` chains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.functions import norm
from closeflow.operators.family import (
    FAM,
    attach,
    family_stats,
    prepare_master,
    requested_numbers,
    requested_stats,
    typed_stats,
)
from closeflow.operators.profile import missing_numbers


def _c(name: str):
    """Lazy column reference, so nothing touches Spark at import time."""
    return lambda: F.col(name)


_AM, _AS, _M, _S = _c("main_active"), _c("sub_active"), _c("main_rows"), _c("sub_rows")


def _scoped_rows(accounts: DataFrame, requests: DataFrame | None, family_cols: list[Column | str]):
    """Requested rows joined with per-family columns computed from the family facts."""
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests)
    labelled = facts.select(FAM, "total_rows", *family_cols)
    return attach(master, labelled)


# ---------------------------------------------------------------- nine-scenario matrix


def matrix_labels() -> list[Column]:
    elig = F.when(_AM() == 1, "ELIGIBLE_CLOSE").when((_AM() == 0) & (_AS() > 0), "DO_NOT_CLOSE").otherwise("SKIP")
    action = (
        F.when((_AM() == 1) & (_AS() > 0), "CLOSE_SUB_AND_MAIN")
        .when(_AM() == 1, "CLOSE_MAIN")
        .when((_AM() == 0) & (_AS() > 0), "INVESTIGATE")
        .otherwise("NA")
    )
    return [elig.alias("eligibility"), action.alias("action_type"), "main_active", "sub_active"]


def classify_matrix(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Nine-scenario matrix per requested family, plus one SKIP row per missing number."""
    rows = _scoped_rows(accounts, requests, matrix_labels()).select(
        F.col(FAM).alias("acct_number"), "acct_id", "acct_type", "status", "eligibility", "action_type"
    )
    missing = missing_numbers(accounts, requests).select(
        F.col(FAM).alias("acct_number"),
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(None).cast("int").alias("acct_type"),
        F.lit(None).cast("string").alias("status"),
        F.lit("SKIP").alias("eligibility"),
        F.lit("NA").alias("action_type"),
    )
    return rows.unionByName(missing)


def classify_active_only(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Matrix on active rows only: exactly one active main makes the family eligible."""
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests)
    labels = facts.select(
        FAM,
        F.col("active_rows").alias("total_rows"),
        F.when(_AM() == 1, "ELIGIBLE_CLOSE").otherwise("SKIP").alias("eligibility"),
        F.when((_AM() == 1) & (_AS() > 0), "CLOSE_SUB_AND_MAIN").when(_AM() == 1, "CLOSE_MAIN").otherwise("NA").alias("action_type"),
    )
    return attach(master.where(F.col("_act")), labels).select(
        F.col(FAM).alias("acct_number"), "acct_id", "acct_type", "eligibility", "action_type", "status", "closed_dt"
    )


# ---------------------------------------------------------------- reason codes

REASON_CODES = (
    "MAIN_ACTIVE_NO_SUB",
    "MAIN_ACTIVE_SUB_CLOSED",
    "MAIN_ACTIVE_SUB_ACTIVE",
    "MAIN_CLOSED_SUB_ACTIVE",
    "NO_MAIN_SUB_ACTIVE",
    "NOT_FOUND_IN_SYSTEM",
    "NOT_IN_STAGE",
    "MAIN_CLOSED_SUB_CLOSED",
    "NO_ACCOUNTS_FOUND",
)


def _reason(requested: Column, in_master: Column) -> Column:
    return (
        F.when(requested & in_master & (_AM() == 1) & (_S() == 0), "MAIN_ACTIVE_NO_SUB")
        .when(requested & in_master & (_AM() == 1) & (_AS() == 0), "MAIN_ACTIVE_SUB_CLOSED")
        .when(requested & in_master & (_AM() == 1), "MAIN_ACTIVE_SUB_ACTIVE")
        .when(requested & in_master & (_AM() == 0) & (_AS() > 0) & (_M() == 0), "NO_MAIN_SUB_ACTIVE")
        .when(requested & in_master & (_AM() == 0) & (_AS() > 0), "MAIN_CLOSED_SUB_ACTIVE")
        .when(requested & ~in_master, "NOT_FOUND_IN_SYSTEM")
        .when(~requested, "NOT_IN_STAGE")
        .when((_AM() == 0) & (_AS() == 0), "MAIN_CLOSED_SUB_CLOSED")
        .otherwise("NO_ACCOUNTS_FOUND")
    )


def _reason_labels(reason: Column) -> tuple[Column, Column]:
    elig = (
        F.when(reason.startswith("MAIN_ACTIVE"), "ELIGIBLE_CLOSE")
        .when(reason.isin("MAIN_CLOSED_SUB_ACTIVE", "NO_MAIN_SUB_ACTIVE"), "DO_NOT_CLOSE")
        .otherwise("SKIP")
    )
    action = (
        F.when(reason == "MAIN_ACTIVE_SUB_ACTIVE", "CLOSE_SUB_AND_MAIN")
        .when(reason.startswith("MAIN_ACTIVE"), "CLOSE_MAIN")
        .when(reason.isin("MAIN_CLOSED_SUB_ACTIVE", "NO_MAIN_SUB_ACTIVE"), "INVESTIGATE")
        .otherwise("NA")
    )
    return elig, action


def classify_reasons(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Reason code, eligibility and action for every master family and every requested number.

    Keeps `closed_dt`, `active_rows` and the row's normal status for the closing job.
    """
    master = prepare_master(accounts)
    stats = family_stats(master).withColumn("_in_master", F.lit(True))
    req = requested_numbers(requests).withColumn("_requested", F.lit(True))
    facts = stats.join(req, FAM, "full_outer").withColumns(
        {
            "_requested": F.coalesce("_requested", F.lit(False)),
            "_in_master": F.coalesce("_in_master", F.lit(False)),
        }
    )
    reason = _reason(F.col("_requested"), F.col("_in_master"))
    elig, action = _reason_labels(F.col("eligibility_reason"))
    labelled = (
        facts.withColumn("eligibility_reason", reason)
        .withColumns({"eligibility": elig, "action_type": action})
        .select(FAM, "total_rows", "active_rows", "_in_master", "eligibility_reason", "eligibility", "action_type")
    )
    rows = attach(master.where(F.col(FAM).isNotNull()), labelled.where(F.col("_in_master")).drop("_in_master")).select(
        F.col(FAM).alias("acct_number"),
        "acct_id",
        "acct_type",
        F.col("status").alias("prev_status"),
        "eligibility_reason",
        "eligibility",
        "action_type",
        "closed_dt",
        "active_rows",
        "_act",
    )
    missing = labelled.where(~F.col("_in_master")).select(
        F.col(FAM).alias("acct_number"),
        F.lit(None).cast("bigint").alias("acct_id"),
        F.lit(None).cast("int").alias("acct_type"),
        F.lit(None).cast("string").alias("prev_status"),
        "eligibility_reason",
        "eligibility",
        "action_type",
        F.lit(None).cast("timestamp_ntz").alias("closed_dt"),
        F.lit(None).cast("bigint").alias("active_rows"),
        F.lit(False).alias("_act"),
    )
    return rows.unionByName(missing)


# ---------------------------------------------------------------- sub-first row actions


def classify_row_actions(accounts: DataFrame) -> DataFrame:
    """Family reason and per-row step (CLOSE_MAIN, CLOSE_SUB, SKIP, INVESTIGATE) over the whole master."""
    master = prepare_master(accounts).where(F.col(FAM).isNotNull())
    reason = (
        F.when((_AM() == 1) & (_S() == 0), "MAIN_ACTIVE_NO_SUB")
        .when((_AM() == 1) & (_AS() == 0), "MAIN_ACTIVE_SUB_CLOSED")
        .when(_AM() == 1, "MAIN_ACTIVE_SUB_ACTIVE")
        .when((_AM() == 0) & (_AS() > 0), "NO_MAIN_SUB_ACTIVE")
        .when((_AM() == 0) & (_AS() == 0), "MAIN_CLOSED_SUB_CLOSED")
        .otherwise("INVESTIGATE")
    )
    facts = family_stats(master).select(FAM, "total_rows", "main_active", "sub_active", reason.alias("eligibility_reason"))
    rows = attach(master, facts)
    action = (
        F.when((_AM() == 1) & F.col("_main"), "CLOSE_MAIN")
        .when((_AM() == 1) & F.col("_sub") & F.col("_act"), "CLOSE_SUB")
        .when((_AM() == 0) & (_AS() == 0), "SKIP")
        .otherwise("INVESTIGATE")
    )
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        "eligibility_reason",
        action.alias("action_type"),
        "closed_dt",
        "_act",
    )


# ---------------------------------------------------------------- set-based and duplicate guard

def _set_action() -> Column:
    return (
        F.when((_AM() > 0) & (_AS() > 0), "CLOSE_SUB_AND_MAIN")
        .when(_AM() > 0, "CLOSE_MAIN")
        .when(_AS() > 0, "DO_NOT_CLOSE")
        .otherwise("SKIP")
    )


def _set_reason() -> Column:
    return (
        F.when((_AM() > 0) & (_AS() > 0), "Main active, sub active")
        .when(_AM() > 0, "Main active, no sub")
        .when(_AS() > 0, "Main closed, sub active")
        .otherwise("No eligible close")
    )


DUP_OFF = "Duplicate structure detected – override disabled"
DUP_ON = "Duplicate structure detected – override enabled"


def set_based_labels(facts: DataFrame, dup_guard: bool = False, override: bool = False) -> DataFrame:
    """Per-family set-based labels; with `dup_guard`, families with duplicate active rows are held."""
    dup = (_AM() > 1) | (_AS() > 1)
    if not dup_guard:
        return facts.withColumns(
            {
                "has_duplicates": dup,
                "eligible_close": _AM() > 0,
                "action_type": _set_action(),
                "eligibility_reason": _set_reason(),
            }
        )
    if override:
        elig = _AM() > 0
        action = F.when(dup, "CLOSE_WITH_DUPLICATES").otherwise(_set_action())
        reason = F.when(dup, DUP_ON).otherwise(_set_reason())
    else:
        elig = F.when(dup, F.lit(False)).otherwise(_AM() > 0)
        action = F.when(dup, "DO_NOT_CLOSE").otherwise(_set_action())
        reason = F.when(dup, DUP_OFF).otherwise(_set_reason())
    return facts.withColumns(
        {"has_duplicates": dup, "eligible_close": elig, "action_type": action, "eligibility_reason": reason}
    )


def set_based_rows(
    accounts: DataFrame,
    requests: DataFrame | None,
    dup_guard: bool = False,
    override: bool = False,
    only: str | None = None,
    also: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """In-scope rows with set-based labels, and the per-family labelled facts.

    `requests=None` puts every family in scope. `only`/`also` narrow the requested numbers
    to one or two; they never add a number that was not requested.
    """
    master = prepare_master(accounts)
    stats = family_stats(master)
    if requests is None:
        facts = stats
    else:
        req = requested_numbers(requests)
        if only is not None:
            wanted = [v for v in (only, also) if v is not None]
            req = req.where(F.col(FAM).isin([w.rstrip(" ").upper() for w in wanted]))
        facts = stats.join(req, FAM, "left_semi")
    labelled = set_based_labels(facts, dup_guard, override)
    rows = attach(master, labelled)
    return rows, labelled


def classify_set_based(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested families are eligible when any main is active; set-based action and readable reason."""
    rows, _ = set_based_rows(accounts, requests)
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        "eligible_close",
        "action_type",
        "eligibility_reason",
    )


def classify_dup_guard(accounts: DataFrame, requests: DataFrame, override: bool = False) -> DataFrame:
    """Set-based labels, holding back families with more than one active main or sub unless overridden."""
    rows, _ = set_based_rows(accounts, requests, dup_guard=True, override=override)
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        "has_duplicates",
        "eligible_close",
        "action_type",
        "eligibility_reason",
        F.lit(override).alias("override"),
    )


# ---------------------------------------------------------------- cascade


def classify_cascade(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """One staged action code per requested number, with expected row counts.

    Also returns the family's active main and sub counts, used by the cascade close.
    """
    stats = family_stats(prepare_master(accounts))
    j = requested_numbers(requests).join(stats, FAM, "left")
    found = F.col("total_rows").isNotNull()
    code = (
        F.when(~found, "NOT_FOUND")
        .when(F.col("active_rows") == 0, "ALREADY_CLOSED")
        .when(_AS() > 0, "CLOSE_SUB_THEN_MAIN")
        .when(_AM() > 0, "CLOSE_MAIN_ONLY")
        .otherwise("UNKNOWN")
    )
    desc = (
        F.when(~found, "Account not found")
        .when(F.col("active_rows") == 0, "Account already closed")
        .when(_AS() > 0, "Active sub accounts exist")
        .when(_AM() > 0, "Only main account active")
        .otherwise("Unhandled state")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        F.col(FAM).alias("acct_number"),
        code.alias("action_code"),
        desc.alias("action_desc"),
        z("main_rows").alias("expected_main_cnt"),
        z("sub_rows").alias("expected_sub_cnt"),
        z("total_rows").alias("expected_total_cnt"),
        F.lit("PENDING").alias("process_status"),
        z("main_active").alias("main_active"),
        z("sub_active").alias("sub_active"),
        z("main_closed").alias("main_closed"),
        z("sub_closed").alias("sub_closed"),
        z("closed_rows").alias("closed_rows"),
    )


# ---------------------------------------------------------------- typed quarantine

DUP_DESC = "Duplicate detected – excluded from closure"


def typed_requests(requests: DataFrame) -> DataFrame:
    """Distinct (normal number, acct_type) pairs of requests with both set."""
    return (
        requests.select(norm("acct_number").alias(FAM), "acct_type")
        .where(F.col(FAM).isNotNull() & F.col("acct_type").isNotNull())
        .distinct()
    )


def classify_quarantine(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """DUPLICATE for rows repeated by (number, type) anywhere in the master; row actions for
    other rows that match a typed request."""
    master = prepare_master(accounts).where(F.col(FAM).isNotNull() & F.col("acct_type").isNotNull())
    typed = typed_stats(master).join(
        typed_requests(requests).withColumn("_req", F.lit(True)), [FAM, "acct_type"], "left"
    )
    typed = typed.where((F.col("typed_rows") > 1) | F.col("_req").isNotNull())
    rows = attach(master, typed, keys=(FAM, "acct_type"))
    dup = F.col("typed_rows") > 1
    code = (
        F.when(dup, "DUPLICATE")
        .when(F.col("_sub") & F.col("_act"), "CLOSE_SUB")
        .when(F.col("_main") & F.col("_act"), "CLOSE_MAIN")
        .otherwise("NO_ACTION")
    )
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        code.alias("action_code"),
        F.when(dup, DUP_DESC).otherwise("Eligible for closure").alias("action_desc"),
        "closed_dt",
        "_act",
    )


# ---------------------------------------------------------------- strict rules


def classify_row_status(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Strict close status per requested row."""
    rows = _scoped_rows(
        accounts,
        requests,
        [
            (_M() > 0).alias("has_main"),
            (_AS() > 0).alias("has_open_sub"),
            (F.col("main_closed") > 0).alias("_closed_main"),
        ],
    )
    status = (
        F.when(F.col("_sub") & ~F.col("has_main"), "ORPHAN_SUB_NO_MAIN")
        .when(F.col("_sub") & F.col("_act") & F.col("_closed_main"), "SUB_ACTIVE_MAIN_CLOSED")
        .when(F.col("_main") & F.col("has_open_sub"), "MAIN_CANNOT_CLOSE_SUB_OPEN")
        .when(F.col("_act"), "CAN_CLOSE")
        .when(F.col("_clo"), "ALREADY_CLOSED")
        .otherwise("ERROR_UNKNOWN")
    )
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        "has_main",
        "has_open_sub",
        status.alias("close_status"),
    )


GROUP_ERRORS = (
    "Main closed but sub accounts still open",
    "Cannot close main until all sub accounts are closed",
    "Open sub accounts exist but no main account found",
    "Sub accounts exist but no main account found",
)


def group_checks(stats: DataFrame, requests: DataFrame, override: bool = False) -> DataFrame:
    """Per requested number: main id and status, sub counts and the first group error."""
    j = requested_numbers(requests).join(stats, FAM, "left")
    main_status = F.col("_first_main.st")
    no_main = F.col("_first_main").isNull()
    open_subs = F.coalesce(_AS(), F.lit(0))
    total_subs = F.coalesce(_S(), F.lit(0))
    err = (
        F.when((main_status == "CLOSED") & (open_subs > 0), GROUP_ERRORS[0])
        .when((main_status == "ACTIVE") & (open_subs > 0), GROUP_ERRORS[1])
        .when(no_main & (open_subs > 0), GROUP_ERRORS[2])
        .when(no_main & (total_subs > 0), GROUP_ERRORS[3])
    )
    if override:
        err = F.lit(None).cast("string")
    return j.select(
        F.col(FAM),
        F.col("total_rows").isNotNull().alias("found"),
        F.col("_first_main.acct_id").alias("main_acct_id"),
        main_status.alias("main_status"),
        total_subs.cast("bigint").alias("total_subs"),
        open_subs.cast("bigint").alias("open_subs"),
        F.coalesce(F.col("sub_closed"), F.lit(0)).cast("bigint").alias("closed_subs"),
        err.alias("group_error"),
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(_AM(), F.lit(0)).alias("main_active"),
        F.coalesce(F.col("main_closed"), F.lit(0)).alias("main_closed"),
    )


def validate_groups(accounts: DataFrame, requests: DataFrame, override: bool = False) -> DataFrame:
    """Per requested family: main status, sub counts and the first group error (cleared by override)."""
    g = group_checks(family_stats(prepare_master(accounts)), requests, override)
    return g.select(
        F.col(FAM).alias("acct_number"),
        "found",
        "main_acct_id",
        "main_status",
        "total_subs",
        "open_subs",
        "closed_subs",
        "group_error",
    )


def classify_row_flags(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Preprocess flags: duplicates by (number, type) are excluded; active subs need a main;
    active mains are always eligible."""
    master = prepare_master(accounts)
    facts = requested_stats(family_stats(master), requests).select(FAM, "total_rows", "main_rows")
    rows = attach(master, facts)
    typed = typed_stats(master).join(facts.select(FAM), FAM, "left_semi")
    rows = attach(rows, typed, keys=(FAM, "acct_type"), how="left")
    dup = F.coalesce(F.col("typed_rows") > 1, F.lit(False))
    sub_ok = ~dup & F.col("_sub") & F.col("_act") & (F.col("main_rows") > 0)
    main_ok = ~dup & F.col("_main") & F.col("_act")
    return rows.select(
        "acct_id",
        F.col(FAM).alias("acct_number"),
        "acct_type",
        "status",
        F.when(dup, "Duplicate account").alias("eligible_reason"),
        sub_ok.alias("eligible_sub_to_close"),
        main_ok.alias("eligible_main_to_close"),
        (sub_ok | main_ok).alias("eligible_to_close"),
    )


# ---------------------------------------------------------------- hold list


def isolate_failures(accounts: DataFrame, requests: DataFrame, hold_list: DataFrame) -> DataFrame:
    """Per held number: whether its hold fires against the cascade plan, the fail point and
    the rows withdrawn from the run."""
    plan = classify_cascade(accounts, requests)
    return isolate_against_plan(plan, hold_list)


def isolate_against_plan(plan: DataFrame, hold_list: DataFrame) -> DataFrame:
    holds = (
        hold_list.select(norm("acct_number").alias(FAM), norm("fail_on").alias("_on"))
        .where(F.col(FAM).isNotNull())
        .groupBy(FAM)
        .agg(F.count_if(F.col("_on") == "SUB").alias("_sub_holds"), F.count_if(F.col("_on") == "MAIN").alias("_main_holds"))
    )
    p = plan.select(F.col("acct_number").alias(FAM), "action_code", "main_active", "sub_active")
    j = holds.join(p, FAM, "left")
    code = F.col("action_code")
    sub_fires = (F.col("_sub_holds") > 0) & (code == "CLOSE_SUB_THEN_MAIN")
    main_fires = (F.col("_main_holds") > 0) & code.isin("CLOSE_SUB_THEN_MAIN", "CLOSE_MAIN_ONLY")
    fired = F.coalesce(sub_fires | main_fires, F.lit(False))
    counts = (F.col("_sub_holds") > 0) | (F.col("_main_holds") > 0)  # holds at an unknown fail point never fire
    not_in_plan = counts & (code.isNull() | (code == "NOT_FOUND"))
    fail_point = F.when(fired & F.coalesce(sub_fires, F.lit(False)), "SUB").when(fired, "MAIN")
    return j.select(
        F.col(FAM).alias("acct_number"),
        F.when(fired | not_in_plan, "FAIL").otherwise("NOT_FIRED").alias("result"),
        fail_point.alias("fail_point"),
        F.when(fail_point == "SUB", 60001).when(fail_point == "MAIN", 60002).cast("int").alias("error_num"),
        F.when(fired, F.col("main_active") + F.col("sub_active")).otherwise(F.lit(0)).cast("bigint").alias("withdrawn_rows"),
    )
