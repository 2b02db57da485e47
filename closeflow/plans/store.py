"""Where jobs write: run folders under a shared base folder, and the run ledger.

Every attempt of a run writes into its own new folder, so a stopped attempt is never
overwritten or deleted: it is superseded by the attempt that the ledger marks SUCCESS.
Readers only follow SUCCESS entries.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from closeflow.context import RunContext
from closeflow.operators.audit import run_ledger

LEDGER_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("event", StringType(), False),
        StructField("event_ts", TimestampNTZType(), False),
        StructField("run_by", StringType(), False),
        StructField("comments", StringType(), True),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir` (or the context's
    checkpoint folder). Raises when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


def attempt_dir(base: str, area: str, run_id: str) -> str:
    """A new folder for one attempt of `run_id` under `base/area`."""
    return f"{base.rstrip('/')}/{area}/run_id={run_id}/attempt={uuid.uuid4().hex}"


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in the order of their names; none if nothing is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def ledger_path(base: str) -> str:
    return f"{base.rstrip('/')}/ledger"


def _run_folder(base: str, run_id: str) -> str:
    """Ledger folder of one run; the name is a digest, so any run id is a safe path."""
    return f"{ledger_path(base)}/run-{hashlib.md5(run_id.encode('utf-8')).hexdigest()}"


def append_event(
    spark: SparkSession, base: str, ctx: RunContext, event: str, comments: dict | str | None = None
) -> None:
    """Append one event row to the ledger.

    Every event is its own small folder under its run's folder, so concurrent runs never
    share a write job's temporary files and the state of one run is read from its own
    folder only. The ledger is append-only and is read as the union of all events.
    """
    text = json.dumps(comments, sort_keys=True) if isinstance(comments, dict) else comments
    # events are stamped with the wall clock, so a retry of a failed run orders after it
    ts = datetime.now(timezone.utc).replace(tzinfo=None)
    row = [(ctx.run_id, event, ts, ctx.user, text)]
    path = f"{_run_folder(base, ctx.run_id)}/event-{uuid.uuid4().hex}"
    spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def read_ledger(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Ledger events of all runs, or of one run; empty when nothing was recorded."""
    folder = f"{ledger_path(base)}/run-*" if run_id is None else _run_folder(base, run_id)
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/event-*")
    except Exception as e:  # the folder does not exist before the first event
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def run_state(spark: SparkSession, base: str, run_id: str) -> tuple[str | None, dict]:
    """Current ledger state of one run and the comments of that state (one row to the driver)."""
    events = read_ledger(spark, base, run_id).where(F.col("run_id") == run_id)
    rows = run_ledger(events).select("status", "comments").collect()
    if not rows:
        return None, {}
    status, comments = rows[0]["status"], rows[0]["comments"]
    try:
        return status, json.loads(comments) if comments else {}
    except ValueError:
        return status, {}


def current_table(spark: SparkSession, base: str, dataset: str, otherwise: DataFrame) -> DataFrame:
    """The version of `dataset` written by the last successful run that wrote one, else `otherwise`.

    `publish_close_run` and `publish_reviewed` read the master through it, so each starts from
    what the one before it left. Who builds a run for `apply_close_run` has to do so too. One
    path reaches the driver.
    """
    path = F.get_json_object("comments", f"$.paths.{dataset}")
    ended = read_ledger(spark, base).where((F.col("event") == "SUCCESS") & path.isNotNull())
    newest = ended.agg(F.max(F.struct("event_ts", path.alias("path"))).alias("last")).first()["last"]
    return otherwise if newest is None else spark.read.parquet(newest["path"])


def restart_run(spark: SparkSession, base: str, ctx: RunContext) -> None:
    """Mark a stopped run as started again under its own run id. Its partial attempt folder
    stays where it is; the new attempt writes a fresh folder and supersedes it."""
    append_event(spark, base, ctx, "STARTED", {"restart": True})
