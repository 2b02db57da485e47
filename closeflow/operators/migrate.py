"""Account migration: legacy numbers mapped to new numbers.

A legacy row is active while its close date is null. Mappings are classified once per
distinct (legacy, new) pair, together with the counts of the legacy number's rows. The
diagnostics read only those; the close and insert change sets join them with the account rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.context import RunContext
from closeflow.functions import norm, ts_text

LEGACY_COLUMNS = ["account_number", "account_type", "customer_name", "address", "open_date", "close_date", "status"]


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def mapping_pairs(account_map: DataFrame) -> DataFrame:
    """Distinct (normal legacy, normal new) pairs with a non-empty new number."""
    return (
        account_map.select(norm("legacy_acct").alias("legacy_acct"), norm("new_acct").alias("new_acct"))
        .where(F.col("legacy_acct").isNotNull() & _nonempty(F.col("new_acct")))
        .distinct()
    )


def classify_mappings(customer_accounts: DataFrame, account_map: DataFrame, new_account_list: DataFrame) -> DataFrame:
    """Each distinct mapping as LEGACY_NOT_FOUND, ALREADY_IN_CSV, ALREADY_IN_SYSTEM or NEEDS_CREATION."""
    return mapping_facts(customer_accounts, account_map, new_account_list).select("legacy_acct", "new_acct", "mapping_class")


def mapping_facts(customer_accounts: DataFrame, account_map: DataFrame, new_account_list: DataFrame) -> DataFrame:
    """Each distinct mapping with its class and the rows of its legacy number: closed_mains,
    open_mains, open_others and open_rows, all null if the number is unknown."""
    kind, is_open = norm("account_type"), F.col("close_date").isNull()
    known = (
        customer_accounts.groupBy(norm("account_number").alias("legacy_acct"))
        .agg(
            F.count_if((kind == "MAIN") & ~is_open).alias("closed_mains"),
            F.count_if((kind == "MAIN") & is_open).alias("open_mains"),
            F.count_if((kind != "MAIN") & is_open).alias("open_others"),
            F.count_if(is_open).alias("open_rows"),
        )
        .where(F.col("legacy_acct").isNotNull())
    )
    listed = new_account_list.select(norm("new_acct").alias("new_acct")).where(_nonempty(F.col("new_acct"))).distinct()
    direct = (
        F.when(F.col("open_rows").isNull(), "LEGACY_NOT_FOUND")
        .when(F.col("_listed").isNotNull(), "ALREADY_IN_CSV")
        .when(F.col("_known").isNotNull(), "ALREADY_IN_SYSTEM")
    )
    j = (
        mapping_pairs(account_map)
        .join(known, "legacy_acct", "left")
        .join(listed.withColumn("_listed", F.lit(True)), "new_acct", "left")
        .join(known.select(F.col("legacy_acct").alias("new_acct"), F.lit(True).alias("_known")), "new_acct", "left")
        .withColumn("_direct", direct)
    )
    per_legacy = j.groupBy("legacy_acct").agg(
        F.count_if(F.col("_direct") == "ALREADY_IN_CSV").alias("_csv"),
        F.count_if(F.col("_direct") == "ALREADY_IN_SYSTEM").alias("_sys"),
    )
    cls = (
        F.when(F.col("_direct").isNotNull(), F.col("_direct"))
        .when(F.col("_csv") > 0, "ALREADY_IN_CSV")
        .when(F.col("_sys") > 0, "ALREADY_IN_SYSTEM")
        .otherwise("NEEDS_CREATION")
    )
    return j.join(per_legacy, "legacy_acct", "left").select(
        "legacy_acct", "new_acct", cls.alias("mapping_class"), "closed_mains", "open_mains", "open_others", "open_rows"
    )


def _active_legacy(customer_accounts: DataFrame) -> DataFrame:
    return customer_accounts.where(F.col("close_date").isNull()).withColumn("_n", norm("account_number"))


def migration_to_close(classes: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Active legacy rows of every legacy number with a valid mapping, each as often as stored."""
    valid = classes.where(F.col("mapping_class") != "LEGACY_NOT_FOUND").select(F.col("legacy_acct").alias("_n")).distinct()
    return _active_legacy(customer_accounts).join(valid, "_n", "left_semi").select(*LEGACY_COLUMNS)


def migration_to_insert(classes: DataFrame, customer_accounts: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """New rows: each active legacy row copied under every NEEDS_CREATION new number of its legacy number."""
    needs = classes.where(F.col("mapping_class") == "NEEDS_CREATION").select(F.col("legacy_acct").alias("_n"), "new_acct")
    j = _active_legacy(customer_accounts).join(needs, "_n", "inner")
    return j.select(
        F.col("new_acct").alias("account_number"),
        "account_type",
        "customer_name",
        "address",
        ctx.ts().alias("open_date"),
        F.lit(None).cast("timestamp_ntz").alias("close_date"),
        F.lit("OPEN").alias("status"),
    )


def migration_counts(facts: DataFrame) -> DataFrame:
    """Per valid mapping: active legacy rows against rows to insert under the new number."""
    return _with_inserts(facts).where(F.col("mapping_class") != "LEGACY_NOT_FOUND").select(
        "legacy_acct",
        "new_acct",
        F.col("open_rows").alias("legacy_active_count"),
        F.col("_inserts").alias("to_insert_count"),
        F.when(F.col("open_rows") == F.col("_inserts"), "Counts verified").otherwise("Count mismatch").alias("verdict"),
    )


def _with_inserts(facts: DataFrame) -> DataFrame:
    """Add the rows that all mappings together insert under each new number."""
    inserts = facts.where(F.col("mapping_class") == "NEEDS_CREATION").groupBy("new_acct").agg(F.sum("open_rows").alias("_inserts"))
    return facts.join(inserts, "new_acct", "left").withColumn("_inserts", F.coalesce("_inserts", F.lit(0)))


MSG_NOT_FOUND = "Mapping skipped because legacy acct not found in snapshot"
MSG_OPEN_SUBS = "Main account closed but one or more SUB accounts are OPEN - manual review required"
MSG_NOTHING_ACTIVE = "No active legacy rows to migrate (all legacy closed)"
MSG_MISMATCH = "Active legacy count does not match number of new accounts to be created"


def migration_log(facts: DataFrame) -> DataFrame:
    """Diagnostics: unknown legacy numbers, closed mains with open subs, nothing active, count mismatches."""
    c = F.col
    needs = c("mapping_class") == "NEEDS_CREATION"

    def event(holds: Column, kind: str, message: str, *details: Column | str) -> Column:
        text = F.concat(*[F.lit(d) if isinstance(d, str) else d.cast("string") for d in details]) if details else F.lit(None).cast("string")
        return F.when(holds, F.struct(F.lit(kind).alias("event_type"), F.lit(message).alias("message"), text.alias("details")))

    events = F.array(
        event(c("mapping_class") == "LEGACY_NOT_FOUND", "INFO", MSG_NOT_FOUND),
        event(
            needs & (c("closed_mains") > 0) & (c("open_others") > 0),
            "WARN", MSG_OPEN_SUBS, "MainActive=", c("open_mains"), "; SubOpen=", c("open_others"),
        ),
        event(needs & (c("open_rows") == 0), "INFO", MSG_NOTHING_ACTIVE),
        event(c("open_rows") != c("_inserts"), "WARN", MSG_MISMATCH, "LegacyActive=", c("open_rows"), "; NewInserts=", c("_inserts")),
    )
    return _with_inserts(facts).select("legacy_acct", "new_acct", F.inline(F.array_compact(events)))


def _state_json(number: Column, typ: Column, name: Column, addr: Column, opened: Column, closed: Column, status: Column) -> Column:
    """JSON object of the seven account fields; null fields are omitted, timestamps as text."""
    return F.to_json(
        F.struct(
            number.alias("AccountNumber"),
            typ.alias("AccountType"),
            name.alias("CustomerName"),
            addr.alias("Address"),
            ts_text(opened, "T").alias("OpenDate"),
            ts_text(closed, "T").alias("CloseDate"),
            status.alias("Status"),
        )
    )


def migration_audit(to_close: DataFrame, inserts: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """CLOSE_LEGACY and INSERT_NEW audit rows with before and after states as JSON."""
    c = F.col
    ts = ctx.ts()
    closes = to_close.select(
        F.lit("CLOSE_LEGACY").alias("action_type"),
        c("account_number").alias("legacy_account"),
        c("account_number").alias("new_account"),
        "account_type",
        _state_json(c("account_number"), c("account_type"), c("customer_name"), c("address"), c("open_date"), c("close_date"), c("status")).alias("before_state"),
        _state_json(c("account_number"), c("account_type"), c("customer_name"), c("address"), c("open_date"), ts, F.lit("CLOSED")).alias("after_state"),
        ts.alias("audit_at"),
    )
    opens = inserts.select(
        F.lit("INSERT_NEW").alias("action_type"),
        F.lit(None).cast("string").alias("legacy_account"),
        c("account_number").alias("new_account"),
        "account_type",
        F.lit(None).cast("string").alias("before_state"),
        _state_json(c("account_number"), c("account_type"), c("customer_name"), c("address"), c("open_date"), c("close_date"), c("status")).alias("after_state"),
        ts.alias("audit_at"),
    )
    return closes.unionByName(opens)


def migrate_accounts(
    customer_accounts: DataFrame, account_map: DataFrame, new_account_list: DataFrame, ctx: RunContext = RunContext()
) -> dict[str, DataFrame]:
    """The whole migration plan: classes, closes, inserts, counts, log and audit.

    Mappings are classified once, into the session's checkpoint folder.
    """
    facts = mapping_facts(customer_accounts, account_map, new_account_list).checkpoint()
    to_close = migration_to_close(facts, customer_accounts)
    inserts = migration_to_insert(facts, customer_accounts, ctx)
    return {
        "classes": facts.select("legacy_acct", "new_acct", "mapping_class"),
        "to_close": to_close,
        "inserts": inserts,
        "counts": migration_counts(facts),
        "log": migration_log(facts),
        "audit": migration_audit(to_close, inserts, ctx),
    }


def migrated_master(customer_accounts: DataFrame, to_close_numbers: DataFrame, inserts: DataFrame, ctx: RunContext) -> DataFrame:
    """Legacy table after migration: valid legacy rows closed, new rows appended."""
    ts = ctx.ts()
    j = customer_accounts.withColumn("_n", norm("account_number")).join(
        to_close_numbers.select(F.col("legacy_acct").alias("_n"), F.lit(True).alias("_close")).distinct(), "_n", "left"
    )
    hit = F.coalesce(F.col("_close"), F.lit(False)) & F.col("close_date").isNull()
    closed = j.select(
        "account_number",
        "account_type",
        "customer_name",
        "address",
        "open_date",
        F.when(hit, ts).otherwise(F.col("close_date")).alias("close_date"),
        F.when(hit, F.lit("CLOSED")).otherwise(F.col("status")).alias("status"),
    )
    return closed.unionByName(inserts.select(*LEGACY_COLUMNS))


def wave_audit(facts: DataFrame, customer_accounts: DataFrame, ctx: RunContext) -> DataFrame:
    """What one wave of a migration changes: a row for each account it closes or appends.

    legacy_acct is the number that a row belonged to, new_acct the number it is appended under
    (null for a close). The columns of the account table show the row after the wave, prev_close_date
    and prev_status what a close replaces.
    """
    ts, no_text = ctx.ts(), F.lit(None).cast("string")
    to_close = migration_to_close(facts, customer_accounts)
    closes = to_close.select(
        norm("account_number").alias("legacy_acct"), no_text.alias("new_acct"),
        *LEGACY_COLUMNS[:5], ts.alias("close_date"), F.lit("CLOSED").alias("status"),
        F.col("close_date").alias("prev_close_date"), F.col("status").alias("prev_status"),
    )
    needs = facts.where(F.col("mapping_class") == "NEEDS_CREATION").select("legacy_acct", F.col("new_acct").alias("_new"))
    opens = closes.join(needs, "legacy_acct").select(
        "legacy_acct", F.col("_new").alias("new_acct"), F.col("_new").alias("account_number"), *LEGACY_COLUMNS[1:4],
        ts.alias("open_date"), F.lit(None).cast("timestamp_ntz").alias("close_date"), F.lit("OPEN").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("prev_close_date"), no_text.alias("prev_status"),
    )
    return closes.unionByName(opens)


def wave_report(facts: DataFrame, audit: DataFrame) -> DataFrame:
    """Each mapping of a wave with the rows closed of its legacy number and the rows appended for it."""
    closed = audit.where(F.col("new_acct").isNull()).groupBy("legacy_acct").agg(F.count("*").alias("closed_rows"))
    inserted = audit.where(F.col("new_acct").isNotNull()).groupBy("legacy_acct", "new_acct").agg(F.count("*").alias("inserted_rows"))
    pairs = facts.select("legacy_acct", "new_acct", "mapping_class")
    return pairs.join(closed, "legacy_acct", "left").join(inserted, ["legacy_acct", "new_acct"], "left").fillna(0, ["closed_rows", "inserted_rows"])


# ---------------------------------------------------------------- close old, open new


def close_and_open(
    customer_accounts: DataFrame, account_map: DataFrame, new_account_list: DataFrame, ctx: RunContext = RunContext()
) -> DataFrame:
    """Audit of closing mapped legacy accounts, opening each missing new number once, and
    backfilling listed numbers still absent."""
    ts = ctx.ts()
    legacy_nums = (
        account_map.select(norm("legacy_acct").alias("_n")).where(_nonempty(F.col("_n"))).distinct()
    )
    ca = customer_accounts.withColumn("_n", norm("account_number"))
    touched = ca.join(legacy_nums, "_n", "left_semi")
    is_open = F.col("close_date").isNull()
    audit = touched.select(
        F.lit(ctx.run_id).alias("run_id"),
        F.col("account_number").alias("account"),
        F.when(is_open, "CLOSE OLD ACCOUNT").otherwise("NO ACTION").alias("action_taken"),
        F.col("open_date").alias("open_before"),
        F.col("close_date").alias("close_before"),
        F.col("open_date").alias("open_after"),
        F.when(is_open, ts).otherwise(F.col("close_date")).alias("close_after"),
        F.lit(None).cast("string").alias("error_message"),
    )
    present = ca.select("_n").where(_nonempty(F.col("_n"))).distinct()
    pairs = mapping_pairs(account_map)
    new_nums = (
        pairs.join(present.withColumnRenamed("_n", "legacy_acct"), "legacy_acct", "left_semi")
        .select(F.col("new_acct").alias("_n"))
        .distinct()
        .join(present, "_n", "left_anti")
    )

    def insert(df: DataFrame, action: str) -> DataFrame:
        return df.select(
            F.lit(ctx.run_id).alias("run_id"),
            F.col("_n").alias("account"),
            F.lit(action).alias("action_taken"),
            F.lit(None).cast("timestamp_ntz").alias("open_before"),
            F.lit(None).cast("timestamp_ntz").alias("close_before"),
            ts.alias("open_after"),
            F.lit(None).cast("timestamp_ntz").alias("close_after"),
            F.lit(None).cast("string").alias("error_message"),
        )

    listed = new_account_list.select(norm("new_acct").alias("_n")).where(_nonempty(F.col("_n"))).distinct()
    backfill = listed.join(present, "_n", "left_anti").join(new_nums, "_n", "left_anti")
    return audit.unionByName(insert(new_nums, "INSERT NEW ACCOUNT")).unionByName(insert(backfill, "BACKFILL ACCOUNT"))


def close_and_open_master(customer_accounts: DataFrame, audit: DataFrame, ctx: RunContext = RunContext()) -> DataFrame:
    """The legacy table after a close-and-open run: rows the audit closes get the run time as
    close date and status CLOSED; inserted and backfilled numbers are appended as open rows."""
    closing = (
        audit.where(F.col("action_taken") == "CLOSE OLD ACCOUNT")
        .select(norm("account").alias("_n"))
        .distinct()
        .withColumn("_close", F.lit(True))
    )
    j = customer_accounts.withColumn("_n", norm("account_number")).join(closing, "_n", "left")
    hit = F.coalesce(F.col("_close"), F.lit(False)) & F.col("close_date").isNull()
    kept = j.select(
        "account_number",
        "account_type",
        "customer_name",
        "address",
        "open_date",
        F.when(hit, ctx.ts()).otherwise(F.col("close_date")).alias("close_date"),
        F.when(hit, F.lit("CLOSED")).otherwise(F.col("status")).alias("status"),
    )
    opened = audit.where(F.col("action_taken").isin("INSERT NEW ACCOUNT", "BACKFILL ACCOUNT")).select(
        F.col("account").alias("account_number"),
        F.lit(None).cast("string").alias("account_type"),
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("address"),
        F.col("open_after").alias("open_date"),
        F.lit(None).cast("timestamp_ntz").alias("close_date"),
        F.lit("OPEN").alias("status"),
    )
    return kept.unionByName(opened)


# ---------------------------------------------------------------- mapping chains


def resolve_map_chains(account_map: DataFrame) -> DataFrame:
    """Follow mappings over several waves to each legacy number's final number.

    Iterative frontier expansion: each round joins the still-moving paths with the
    one-row-per-number out-degree table. The loop ends when no path moves, so the number
    of rounds is the longest chain, not the data size. Every round is checkpointed to the
    session's checkpoint directory, which cuts the lineage and makes the emptiness test
    cheap.
    """
    edges = mapping_pairs(account_map)
    out = (
        edges.groupBy(F.col("legacy_acct").alias("cur"))
        .agg(F.count(F.lit(1)).alias("_deg"), F.min("new_acct").alias("_next"))
        .checkpoint()
    )
    starts = (
        account_map.select(norm("legacy_acct").alias("legacy_acct")).where(F.col("legacy_acct").isNotNull()).distinct()
    )
    frontier = starts.select(
        "legacy_acct", F.col("legacy_acct").alias("cur"), F.lit(0).alias("hops"), F.array("legacy_acct").alias("path")
    )
    deg = F.coalesce(F.col("_deg"), F.lit(0))
    outcome = (
        F.when(deg == 0, "RESOLVED")
        .when(deg >= 2, "AMBIGUOUS")
        .when(F.array_contains(F.col("path"), F.col("_next")), "CYCLE")
    )
    done = None
    while True:
        step = frontier.join(out, "cur", "left").withColumn("_outcome", outcome).checkpoint()
        finished = step.where(F.col("_outcome").isNotNull()).select(
            "legacy_acct", F.col("cur").alias("final_acct"), F.col("hops").cast("int"), F.col("_outcome").alias("outcome")
        )
        done = finished if done is None else done.unionByName(finished)
        moving = step.where(F.col("_outcome").isNull()).select(
            "legacy_acct",
            F.col("_next").alias("cur"),
            (F.col("hops") + 1).alias("hops"),
            F.array_append(F.col("path"), F.col("_next")).alias("path"),
        )
        if moving.isEmpty():
            return done
        frontier = moving
