"""Sinks of running summaries: each micro-batch adds the rows that it updated.

The current summary has the newest row of every key. Every few batches, while the stream goes
on, these rows are written as a snapshot. Readers take the newest whole snapshot and the
batches after it, so reading does not take longer with the age of the stream. A batch that is
replayed after a restart writes the same rows again, which changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from closeflow.plans.store import found_paths

#: A snapshot is written after so many batches.
SNAPSHOT_EVERY = 20
#: Keeps the state of a stream on disk and off the heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def current_folders(spark: SparkSession, sink: str) -> list[str]:
    """The newest snapshot and the batches after it. Folders still being written are left out."""
    whole = [path.rpartition("/")[0] for path in found_paths(spark, f"{sink.rstrip('/')}/*/_SUCCESS")]
    place = {path: re.search(r"(batch|snapshot)=(\d+)-", path) for path in whole}
    snapshots = [(int(m[2]), path) for path, m in place.items() if m and m[1] == "snapshot"]
    last, newest = max(snapshots, default=(-1, ""))
    return [newest] * bool(newest) + [path for path, m in place.items() if m and m[1] == "batch" and int(m[2]) > last]


def read_newest(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The current summary: the newest row of every key, with the number of the batch that wrote it."""
    rows = spark.read.parquet(*current_folders(spark, sink))
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *others)).alias("newest")).select(*keys, "newest.*")


def newest_by(sink: str, keys: Sequence[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A writer of micro-batches for `foreachBatch`, with a snapshot after `every` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        place = f"{batch_id:09d}-{uuid.uuid4().hex}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{sink.rstrip('/')}/batch={place}")
        if (batch_id + 1) % every == 0:
            read_newest(batch.sparkSession, sink, keys).write.parquet(f"{sink.rstrip('/')}/snapshot={place}")

    return write


def start_summary(
    rows: DataFrame, keys: Sequence[str], checkpoint: str, sink: str, available_now: bool = True, every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Start a running summary that writes the rows updated by each micro-batch to `sink`.

    Each batch commits every state store, however few rows it brings. So the state lies in at most
    one store for each core of the cluster, and a larger number of shuffle partitions is left to
    other queries of the session. A summary that goes on from its checkpoint keeps the stores it has.
    """
    spark = rows.sparkSession
    stores = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(stores), "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    before = {name: spark.conf.get(name) for name in settings}
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(newest_by(sink, keys, every))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    try:  # a stream copies the session's settings when it starts
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def drop_repeated_rows(rows: DataFrame) -> DataFrame:
    """A stream without exact repeats, however late they come.

    The state holds 128 bits for each row instead of all its values. Null columns count by
    their place, since hashes pass over nulls.
    """
    values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    hashes = {"_low": F.xxhash64(*values), "_high": F.xxhash64(F.lit(1), *values)}
    return rows.withColumns(hashes).dropDuplicates([*hashes]).drop(*hashes)
