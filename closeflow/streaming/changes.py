"""Each account's latest confirmed change, as audit rows and run events stream in.

One query keeps what every run changed in every account, the other the state of every run. A
change counts while its run stands as successful, so the two meet when the result is read:
changes of a run that has not ended wait in the sink, and those of a run that was started
again drop out until it succeeds again. Neither query has a time limit, so rows may come late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closeflow.operators.audit import event_rank
from closeflow.plans.store import LEDGER_SCHEMA
from closeflow.streaming.audit import LOG_SCHEMA
from closeflow.streaming.sinks import SNAPSHOT_EVERY, drop_repeated_rows, read_newest, start_summary


def start_confirmed_changes(
    spark: SparkSession, log: str, events: str, checkpoint: str, sink: str, files_per_batch: int = 1000, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
) -> list[StreamingQuery]:
    """Start both queries over folders in which files of the audit log and of the run ledger land."""
    source = lambda schema, folder: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    changed = drop_repeated_rows(source(LOG_SCHEMA, log).where("change_flag"))
    changes = changed.groupBy("acct_id", "run_id").agg(
        F.count("*").alias("changes"), F.max(F.struct("change_ts", "logged_at", "new_status", "new_closed_dt")).alias("last")
    )
    runs = source(LEDGER_SCHEMA, events).groupBy("run_id").agg(F.max(F.struct("event_ts", event_rank(F.col("event")).alias("rank"), "event")).alias("last"))
    return [
        start_summary(rows, keys, f"{checkpoint}/{name}", f"{sink}/{name}", available_now, snapshot_every)
        for name, rows, keys in (("changes", changes, ["acct_id", "run_id"]), ("runs", runs, ["run_id"]))
    ]


def read_confirmed_changes(spark: SparkSession, sink: str) -> DataFrame:
    """Per account, how many changes stand confirmed now, and the last of them."""
    runs = read_newest(spark, f"{sink}/runs", ["run_id"]).where("last.event = 'SUCCESS'").select("run_id")
    changes = read_newest(spark, f"{sink}/changes", ["acct_id", "run_id"]).join(runs, "run_id")
    last = F.struct("last.change_ts", "last.logged_at", "run_id", "last.new_status", "last.new_closed_dt")
    by_account = changes.groupBy("acct_id").agg(F.sum("changes").alias("changes"), F.max(last).alias("last"))
    return by_account.select("acct_id", "changes", "last.run_id", "last.new_status", "last.new_closed_dt", "last.change_ts")
