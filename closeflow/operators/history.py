"""Reports and reversals from the audit that earlier runs left.

Only changes that successful runs audited count, whatever rows failed or stopped runs left,
and a row that was logged twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeflow.functions import is_closed, norm
from closeflow.operators.audit import run_ledger, successful_runs


def confirmed_changes(change_log: DataFrame, events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of the log rows in which a successful run changed an account."""
    rows = change_log.where("change_flag").select("run_id", *columns)
    return rows.join(successful_runs(events), "run_id", "left_semi")


def audit_drift(accounts: DataFrame, change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts whose master row disagrees with the last change that a successful run audited.

    drift: MISSING (not in the master), NOT_CLOSED (audited as closed, still active), STATUS
    (another status) or DATE (another close date).
    """
    changes = confirmed_changes(change_log, events, "acct_id", "change_ts", "logged_at", "new_status", "new_closed_dt")
    last = changes.groupBy("acct_id").agg(F.max(F.struct("change_ts", "logged_at", "run_id", "new_status", "new_closed_dt")).alias("last"))
    master = accounts.select("acct_id", F.col("status").alias("master_status"), F.col("closed_dt").alias("master_closed_dt"), F.lit(True).alias("found"))
    audited, now = norm("last.new_status"), norm("master_status")
    drift = (
        F.when(F.col("found").isNull(), "MISSING")
        .when((audited == "CLOSED") & (now == "ACTIVE"), "NOT_CLOSED")
        .when(~audited.eqNullSafe(now), "STATUS")
        .when(~F.col("last.new_closed_dt").eqNullSafe(F.col("master_closed_dt")), "DATE")
    )
    return (
        last.join(master, "acct_id", "left")
        .withColumn("drift", drift)
        .where("drift is not null")
        .select(
            "acct_id", "drift", "last.run_id", "last.change_ts", F.col("last.new_status").alias("audited_status"), "master_status",
            F.col("last.new_closed_dt").alias("audited_closed_dt"), "master_closed_dt",
        )
    )


def undone_closes(accounts: DataFrame, change_log: DataFrame, events: DataFrame, since: str, until: str) -> DataFrame:
    """What each account gets back when the successful runs started from `since` until before `until` are undone.

    An account that another run changed after its first undone change is KEPT as it is. Others
    are RESTORED to the status and close date from before that change.
    """
    started = F.col("started_at")
    runs = run_ledger(events).where(F.col("status") == "SUCCESS")
    undone = (started >= F.lit(since).cast("timestamp_ntz")) & (started < F.lit(until).cast("timestamp_ntz"))
    runs = runs.select("run_id", F.coalesce(undone, F.lit(False)).alias("undone"))
    changes = change_log.where("change_flag").distinct().join(runs, "run_id")
    place = F.struct("change_ts", "logged_at", "run_id", "prev_status", "prev_closed_dt")
    by_account = changes.groupBy("acct_id").agg(
        F.count_if("undone").alias("undone_changes"),
        F.min(F.when(F.col("undone"), place)).alias("first"),
        F.max(F.when(~F.col("undone"), place)).alias("last_other"),
    )
    kept = F.coalesce(F.col("last_other") > F.col("first"), F.lit(False))
    restored = lambda column: F.when(~kept, F.col(f"first.{column}")).alias(column.replace("prev", "restored"))
    found = by_account.where("undone_changes > 0").join(accounts.select("acct_id", "acct_number"), "acct_id")
    return found.select(
        "acct_id", "acct_number", "undone_changes", F.when(kept, "KEPT").otherwise("RESTORED").alias("result"), restored("prev_status"), restored("prev_closed_dt")
    )


def requests_vs_closes(requests: DataFrame, change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Per account number, its request lines beside its closes by successful runs.

    A close counts as requested if a request for its number had been loaded by then. outcome:
    DONE, PENDING (requested, not closed since) or NOT_REQUESTED.
    """
    number = norm("acct_number").alias("number")
    lines = requests.where("acct_number is not null").select(number, "batch_file", "line_no", "loaded_at")
    asked = lines.groupBy("number", "batch_file", "line_no").agg(F.min("loaded_at").alias("loaded_at"))
    asked = asked.groupBy("number").agg(F.count("*").alias("request_lines"), F.min("loaded_at").alias("first_loaded_at"))
    closes = confirmed_changes(change_log, events, *[c for c in change_log.columns if c != "run_id"]).where(is_closed("new_status") & F.col("acct_number").isNotNull())
    # closes are counted by time first, so that a number with very many closes joins as few rows
    closes = closes.distinct().groupBy(number, "change_ts").agg(F.count("*").alias("n"))
    both = closes.join(asked, "number", "full_outer")
    requested = F.coalesce(F.col("first_loaded_at") <= F.col("change_ts"), F.lit(False))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counted = both.groupBy("number").agg(
        F.coalesce(F.max("request_lines"), F.lit(0)).alias("request_lines"), F.min("first_loaded_at").alias("first_loaded_at"),
        total(requested).alias("requested_closes"), total(~requested).alias("unrequested_closes"), F.min(F.when(requested, F.col("change_ts"))).alias("first_closed_at"),
    )
    outcome = F.when(F.col("requested_closes") > 0, "DONE").when(F.col("request_lines") > 0, "PENDING").otherwise("NOT_REQUESTED")
    return counted.withColumnRenamed("number", "acct_number").withColumn("outcome", outcome)


def trace_requests(requests: DataFrame, run_requests: DataFrame, events: DataFrame, change_log: DataFrame) -> DataFrame:
    """Per request line, the runs that took it up and what the successful ones closed of its number."""
    line = ["batch_file", "line_no"]
    lines = requests.groupBy(*line).agg(F.min("acct_number").alias("acct_number"))
    taken = run_requests.select("run_id", *line).distinct().join(run_ledger(events).select("run_id", "status"), "run_id", "left")
    taken = taken.join(lines.select(*line, norm("acct_number").alias("number")), line)
    runs = taken.groupBy(*line, "number").agg(
        F.count("*").alias("runs"), F.array_sort(F.collect_list(F.when(F.col("status") == "SUCCESS", F.col("run_id")))).alias("successful")
    )
    # lines of one number that the same runs took up have the same closes, which are looked up once
    closes = change_log.where(F.col("change_flag") & is_closed("new_status")).select("run_id", norm("acct_number").alias("number"), "acct_id", "change_ts")
    asked = runs.select("number", "successful").distinct().withColumn("run_id", F.explode("successful"))
    found = asked.join(closes, ["run_id", "number"]).groupBy("number", "successful").agg(F.count_distinct("acct_id").alias("closed_accounts"), F.min("change_ts").alias("first_closed_at"))
    traced = runs.join(found, ["number", "successful"], "left").select(*line, "runs", F.size("successful").cast("long").alias("successful_runs"), "closed_accounts", "first_closed_at")
    joined = lines.join(traced, line, "left").fillna(0, ["runs", "successful_runs", "closed_accounts"])
    outcome = (
        F.when(F.col("closed_accounts") > 0, "CLOSED").when(F.col("successful_runs") > 0, "NOTHING_CLOSED").when(F.col("runs") > 0, "NOT_SUCCESSFUL").otherwise("WAITING")
    )
    return joined.select(*line, "acct_number", "runs", "successful_runs", "closed_accounts", "first_closed_at", outcome.alias("outcome"))


def month_end_status(accounts: DataFrame, change_log: DataFrame, events: DataFrame, first: str, months: int) -> DataFrame:
    """Accounts of each type by status at the end of `months` months, the first of which starts at `first`.

    An account keeps a status from one change to the next, and before its first change had the
    one that this change replaced. Each such span adds to the month in which it begins and
    takes away where it ends, so months are summed up and no account is copied for each of them.
    """
    columns = ("acct_id", "change_ts", "logged_at", "prev_status", "new_status")
    order = Window.partitionBy("acct_id").orderBy("change_ts", "logged_at", "run_id", "prev_status", "new_status")
    changes = confirmed_changes(change_log, events, *columns).distinct().withColumn("next_ts", F.lead("change_ts").over(order)).withColumn("place", F.row_number().over(order))
    begin, never = F.lit(first).cast("timestamp_ntz"), F.lit(months)

    def month(moment: Column) -> Column:
        """The first month whose end comes after a moment."""
        passed = (F.year(moment) - F.year(begin)) * 12 + F.month(moment) - F.month(begin)
        return F.when(moment.isNull(), never).otherwise(F.least(F.greatest(passed, F.lit(0)), never)).cast("int")

    def span(since: Column, until: Column, status: str | Column) -> Column:
        return F.struct(month(F.greatest(since, "open_dt")).alias("since"), until.alias("until"), norm(status).alias("status")).alias("span")

    opened, start = accounts.select("acct_id", "acct_type", "open_dt", "status", "closed_dt"), F.col("open_dt")
    changed = opened.select("acct_id", "acct_type", "open_dt").join(changes, "acct_id")
    unchanged = opened.join(changes.select("acct_id").distinct(), "acct_id", "left_anti")
    dated = is_closed("status") & F.col("closed_dt").isNotNull()
    spans = (
        changed.select("acct_type", span(F.col("change_ts"), month(F.col("next_ts")), "new_status"))
        .union(changed.where("place = 1").select("acct_type", span(start, month(F.col("change_ts")), "prev_status")))
        .union(unchanged.where(dated).select("acct_type", span(start, month(F.col("closed_dt")), F.lit("ACTIVE"))))
        .union(unchanged.select("acct_type", span(F.when(dated, F.col("closed_dt")).otherwise(start), never, "status")))
    )
    spans = spans.select("acct_type", "span.*").where("since < until")
    counted = spans.groupBy("acct_type", "status", "since", "until").agg(F.count("*").alias("n"))
    by_month = counted.select("acct_type", "status", F.explode(F.sequence("since", F.col("until") - 1)).alias("month"), "n")
    end = F.last_day(F.add_months(begin.cast("date"), F.col("month")))
    return by_month.groupBy(end.alias("month_end"), "acct_type", "status").agg(F.sum("n").alias("account_count"))


def stale_holds(hold_list: DataFrame, accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Holds that cannot work as meant: their number is not requested or not in the master, or their fail point is unknown."""
    holds = hold_list.groupBy(norm("acct_number").alias("acct_number"), norm("fail_on").alias("fail_on")).agg(
        F.count("*").alias("hold_rows"), F.max("added_at").alias("last_added_at")
    )
    known = lambda table, name: table.where("acct_number is not null").select(norm("acct_number").alias("acct_number")).distinct().withColumn(name, F.lit(True))
    joined = holds.join(known(requests, "_requested"), "acct_number", "left").join(known(accounts, "_there"), "acct_number", "left")
    flags = {
        "not_requested": F.col("_requested").isNull(), "not_in_master": F.col("_there").isNull(), "unknown_fail_on": ~F.coalesce(F.col("fail_on").isin("SUB", "MAIN"), F.lit(False)),
    }
    return joined.withColumns(flags).where(" or ".join(flags)).select("acct_number", "fail_on", *flags, "hold_rows", "last_added_at")
