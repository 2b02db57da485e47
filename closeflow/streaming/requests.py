"""Running per-number summary of close requests as request files land.

The stream is read from a landing folder of Parquet files. Reloaded lines are exact
copies (same file, line and load time), so they are dropped by a deduplication keyed on
(batch_file, line_no, loaded_at). It has no time limit, so a file counts whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from closeflow.functions import norm
from closeflow.streaming.sinks import read_newest, start_summary

REQUEST_SCHEMA = StructType(
    [
        StructField("batch_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("acct_number", StringType()),
        StructField("acct_type", IntegerType()),
        StructField("status", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("requested_by", StringType()),
    ]
)


def start_request_summary(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming summary over `landing`, with its state and progress in `checkpoint`."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = (
        reader.parquet(landing)
        .where(F.col("acct_number").isNotNull())
        # no watermark: a file may land at any time after its load day and still counts
        .dropDuplicates(["batch_file", "line_no", "loaded_at"])
    )
    summary = lines.groupBy(norm("acct_number").alias("acct_number")).agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.count_if(F.coalesce(F.col("acct_type").isin(1, 2), F.lit(False))).alias("typed_lines"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return start_summary(summary, ["acct_number"], checkpoint, sink, available_now)


def read_request_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The current summary: the newest row of every number across the sink's batches."""
    return read_newest(spark, sink, ["acct_number"]).drop("batch_id")
