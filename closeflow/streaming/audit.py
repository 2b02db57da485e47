"""Running counts of audit rows per run and action as the audit log streams in.

Two streaming queries share one landing folder. The first drops exact repeated rows,
without a time limit, and counts rows, changed rows and the change-time
span per (run, action). The second keeps the distinct (run, action, account) keys in
the state store and counts accounts per (run, action). Each writes updated groups per
micro-batch; :func:`read_audit_counts` joins the newest rows of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from closeflow.streaming.sinks import drop_repeated_rows, read_newest, start_summary

LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("acct_id", LongType()),
        StructField("acct_number", StringType()),
        StructField("acct_type", IntegerType()),
        StructField("action_type", StringType()),
        StructField("prev_status", StringType()),
        StructField("new_status", StringType()),
        StructField("prev_closed_dt", TimestampNTZType()),
        StructField("new_closed_dt", TimestampNTZType()),
        StructField("change_flag", BooleanType()),
        StructField("change_ts", TimestampNTZType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)


def start_audit_counts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both streaming queries; their checkpoints live under `checkpoint`."""

    def source():
        r = spark.readStream.schema(LOG_SCHEMA)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r.parquet(landing)

    counts = drop_repeated_rows(source()).groupBy("run_id", "action_type").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.coalesce(F.col("change_flag"), F.lit(False))).alias("changed_rows"),
        F.min("change_ts").alias("first_change_ts"),
        F.max("change_ts").alias("last_change_ts"),
    )
    accounts = (
        source()
        .dropDuplicates(["run_id", "action_type", "acct_id"])
        .groupBy("run_id", "action_type")
        .agg(F.count("acct_id").alias("account_count"))
    )
    return [
        start_summary(df, ["run_id", "action_type"], f"{checkpoint}/{name}", f"{sink}/{name}", available_now)
        for name, df in (("rows", counts), ("accounts", accounts))
    ]


def read_audit_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts per (run_id, action_type)."""
    keys = ["run_id", "action_type"]
    rows = read_newest(spark, f"{sink}/rows", keys).drop("batch_id")
    accounts = read_newest(spark, f"{sink}/accounts", keys).drop("batch_id")
    joined = rows.join(accounts, keys, "left").withColumn("account_count", F.coalesce("account_count", F.lit(0)))
    return joined.select(*keys, "log_rows", "changed_rows", "account_count", "first_change_ts", "last_change_ts")


def audit_counts(log: DataFrame) -> DataFrame:
    """The same counts over the whole audit table as a batch query."""
    d = log.distinct()
    return d.groupBy("run_id", "action_type").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.coalesce(F.col("change_flag"), F.lit(False))).alias("changed_rows"),
        F.count_distinct("acct_id").alias("account_count"),
        F.min("change_ts").alias("first_change_ts"),
        F.max("change_ts").alias("last_change_ts"),
    )
