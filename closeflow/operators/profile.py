"""Scoping and profiling of account families, before any policy decides anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.functions import norm, row_key, ts_key
from closeflow.operators.family import (
    FAM,
    attach,
    family_stats,
    prepare_master,
    requested_numbers,
    requested_stats,
    typed_stats,
)

MASTER_COLUMNS = [
    "acct_id",
    "acct_number",
    "acct_type",
    "status",
    "open_dt",
    "closed_dt",
    "customer_name",
    "address",
    "modify_dt",
    "modify_user",
]


def normalize_accounts(accounts: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Map the master layout and the legacy customer-account layout onto one schema.

    Master rows keep their id and dates; number and status take their normal form.
    Legacy rows get type 1 for MAIN and 2 for any other type word, a status from the
    close date (null means ACTIVE), and an id hashed from the row's own values.
    """
    master = accounts.select(
        F.lit("master").alias("layout"),
        F.col("acct_id").cast("bigint"),
        norm("acct_number").alias("acct_number"),
        F.col("acct_type").cast("int"),
        norm("status").alias("status"),
        "open_dt",
        "closed_dt",
        "customer_name",
        "address",
    )
    t = norm("account_type")
    legacy = customer_accounts.select(
        F.lit("legacy").alias("layout"),
        row_key(
            "account_number", "account_type", "customer_name", "address", ts_key("open_date"), ts_key("close_date"), "status"
        ).alias("acct_id"),
        norm("account_number").alias("acct_number"),
        F.when(t.isNull(), F.lit(None)).when(t == "MAIN", F.lit(1)).otherwise(F.lit(2)).cast("int").alias("acct_type"),
        F.when(F.col("close_date").isNull(), F.lit("ACTIVE")).otherwise(F.lit("CLOSED")).alias("status"),
        F.col("open_date").alias("open_dt"),
        F.col("close_date").alias("closed_dt"),
        "customer_name",
        "address",
    )
    return master.unionByName(legacy)


def scope_accounts(
    accounts: DataFrame, requests: DataFrame, only: str | None = None, also: str | None = None
) -> DataFrame:
    """Master rows whose family was requested, each once, all ten columns raw.

    `only` (and optionally `also`) narrow the scope to those requested numbers; they never
    add a number that was not requested.
    """
    master = prepare_master(accounts)
    if only is not None:
        wanted = [v.rstrip(" ").upper() for v in (only, also) if v is not None]
        requests = requests.where(norm("acct_number").isin(wanted))
    scoped = requested_stats(family_stats(master), requests).select(FAM, "total_rows")
    return attach(master, scoped).select(*MASTER_COLUMNS)


def family_profile(accounts: DataFrame) -> DataFrame:
    """Per family: existence flags and row counts by type and status."""
    s = family_stats(prepare_master(accounts))
    return s.select(
        F.col(FAM).alias("acct_number"),
        (F.col("main_rows") > 0).alias("main_exists"),
        (F.col("sub_rows") > 0).alias("sub_exists"),
        "total_rows",
        "main_rows",
        "sub_rows",
        "active_rows",
        "closed_rows",
        (F.col("total_rows") - F.col("active_rows")).alias("inactive_rows"),
        "main_active",
        "main_closed",
        (F.col("main_rows") - F.col("main_active")).alias("main_inactive"),
        "sub_active",
        "sub_closed",
        (F.col("sub_rows") - F.col("sub_active")).alias("sub_inactive"),
    )


# acct_id values of one range bucket are joined into one piece before the family-level
# concatenation, so no single task sorts a whole large family.
ID_BUCKET = 65_536


def family_summary(accounts: DataFrame) -> DataFrame:
    """Two rows per family (mains and subs): count, exists flag, ordered id list, active and closed counts.

    The id list is built in two levels: ids are first sorted and joined within
    (family, type, id-range bucket) groups of bounded size, then the pieces are joined in
    bucket order per family. Accounts of other types only show that their family exists.
    """
    master = prepare_master(accounts).where(F.col(FAM).isNotNull())
    kind = F.when(F.col("acct_type").isin(1, 2), F.col("acct_type"))
    bucket = F.when(kind.isNotNull(), F.floor(F.col("acct_id") / F.lit(ID_BUCKET)))
    pieces = master.groupBy(FAM, kind.alias("_kind"), bucket.alias("_b")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(kind.isNotNull(), F.col("acct_id")))), lambda x: x.cast("string")), ",").alias("_ids"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_act").alias("_a"),
        F.count_if("_clo").alias("_c"),
    )

    def of_type(code: int) -> Column:
        def total(name: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("_kind") == code, F.col(name))), F.lit(0))

        parts = F.array_sort(F.collect_list(F.when(F.col("_kind") == code, F.struct("_b", "_ids"))))
        ids = F.when(F.size(parts) > 0, F.array_join(F.transform(parts, lambda p: p["_ids"]), ","))
        return F.struct(
            F.lit(code).alias("acct_type"), total("_n").alias("row_count"), (total("_n") > 0).alias("type_exists"), ids.alias("acct_ids"),
            total("_a").alias("active_count"), total("_c").alias("closed_count"),
        )

    families = pieces.groupBy(FAM).agg(F.array(of_type(1), of_type(2)).alias("_types"))
    return families.select(F.col(FAM).alias("acct_number"), F.inline("_types"))


def request_coverage(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Numbers on either side (requests, master) with presence flags and master row counts."""
    s = family_stats(prepare_master(accounts)).withColumn("_in_master", F.lit(True))
    r = requested_numbers(requests).withColumn("_requested", F.lit(True))
    j = s.join(r, FAM, "full_outer")

    def z(c: str, name: str | None = None):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name or c)

    return j.select(
        F.col(FAM).alias("acct_number"),
        F.coalesce("_requested", F.lit(False)).alias("exists_in_stage"),
        F.coalesce("_in_master", F.lit(False)).alias("exists_in_tmp"),
        z("main_rows", "main_exists"),
        z("sub_rows", "sub_exists"),
        z("total_rows", "total_per_acct"),
        z("active_rows", "total_active"),
        z("closed_rows", "total_closed"),
        z("main_active"),
        z("sub_active"),
    )


def missing_numbers(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct normal requested numbers with no master row, as column `fam`."""
    known = prepare_master(accounts).select(FAM).where(F.col(FAM).isNotNull()).distinct()
    return requested_numbers(requests).join(known, FAM, "left_anti")


def missing_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested numbers absent from the master, as skip-and-fail log rows."""
    return missing_numbers(accounts, requests).select(
        F.col(FAM).alias("acct_number"),
        F.lit("SKIP").alias("eligibility"),
        F.lit("NA").alias("action_type"),
        F.lit("FAIL").alias("status_flag"),
        F.lit("Account not found in system").alias("status_details"),
    )


def orphan_subs(accounts: DataFrame) -> DataFrame:
    """Sub rows, of any status, whose family has no main row at all."""
    master = prepare_master(accounts)
    no_main = family_stats(master).where(F.col("main_rows") == 0).select(FAM, "total_rows")
    subs = master.where(F.col("_sub"))
    return attach(subs, no_main).select(
        "acct_id", F.col(FAM).alias("acct_number"), "acct_type", "status"
    )


def find_duplicates(accounts: DataFrame, rule: str | None = None) -> DataFrame:
    """Rows breaking a duplicate rule: 'typed' (number and type), 'family' (number) or 'active'
    (more than one active main or active sub in the family). `rule` keeps one rule only."""
    master = prepare_master(accounts).where(F.col(FAM).isNotNull())
    stats = family_stats(master).select(FAM, "total_rows", "main_active", "sub_active")
    typed = typed_stats(master)
    rows = attach(master, stats, how="inner")
    rows = attach(rows, typed, keys=(FAM, "acct_type"), how="left")
    active_dup = (F.col("main_active") > 1) | (F.col("sub_active") > 1)
    flags = F.array(
        F.when(F.coalesce(F.col("typed_rows"), F.lit(0)) > 1, F.struct(F.lit("typed").alias("rule"), F.col("typed_rows").alias("group_rows"))),
        F.when(F.col("total_rows") > 1, F.struct(F.lit("family").alias("rule"), F.col("total_rows").alias("group_rows"))),
        F.when(active_dup, F.struct(F.lit("active").alias("rule"), F.col("total_rows").alias("group_rows"))),
    )
    exploded = rows.select(
        "acct_id", F.col(FAM).alias("acct_number"), "acct_type", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("f")
    )
    out = exploded.select(
        F.col("f.rule").alias("rule"),
        "acct_id",
        "acct_number",
        "acct_type",
        F.col("f.group_rows").cast("bigint").alias("group_rows"),
    )
    return out if rule is None else out.where(F.col("rule") == rule)


def family_shape_census(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested families counted by shape, to choose a policy before running one."""
    s = family_stats(prepare_master(accounts))
    j = requested_numbers(requests).join(s, FAM, "left")
    m, sr = F.col("main_rows"), F.col("sub_rows")
    am, as_ = F.col("main_active"), F.col("sub_active")
    shape = (
        F.when(F.col("total_rows").isNull(), "NOT_IN_MASTER")
        .when(am >= 2, "MULTI_ACTIVE_MAIN")
        .when((am == 1) & (sr == 0), "MAIN_ONLY")
        .when((am == 1) & (as_ == 0) & (sr == 1), "MAIN_ONE_CLOSED_SUB")
        .when((am == 1) & (as_ == 0), "MAIN_CLOSED_SUBS")
        .when((am == 1) & (as_ == 1), "MAIN_ONE_ACTIVE_SUB")
        .when(am == 1, "MAIN_ACTIVE_SUBS")
        .when((as_ >= 1) & (m == 0), "NO_MAIN_SUB_ACTIVE")
        .when(as_ >= 1, "MAIN_CLOSED_SUB_ACTIVE")
        .otherwise("NOTHING_ACTIVE")
    )
    return (
        j.withColumn("shape", shape)
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("families"), F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("master_rows"))
    )
