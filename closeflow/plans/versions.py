"""The account master in versions, stored in parts.

A part holds whole families, so a run rewrites only the parts in which it changes accounts.
A version is one small file that names the folder of every part. It appears at once, so
readers see the whole old or the whole new master. A version file is never replaced: of two
runs that started from the same version, only the first to finish can publish, and the later
one is refused instead of undoing its closes.

`base` is a folder that all executors share. Runs are recorded in the ledger under it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closeflow.context import RunContext
from closeflow.functions import norm
from closeflow.operators.reconcile import apply_changes
from closeflow.plans.store import append_event, attempt_dir, found_paths

#: Parts of a new master. More parts mean less rewriting by small runs and more files.
PARTS = 32
FILE_SCHEMA = "number int, started_from int, run_id string, audit string, count int, columns string, parts map<string,string>"


class NewerVersion(RuntimeError):
    """Another run has published since this one read the master."""


class Version(NamedTuple):
    """One state of the master: the folder of every part that has rows, and which run left it."""

    number: int
    started_from: int | None
    run_id: str
    audit: str | None
    count: int
    columns: str
    parts: dict[int, str]


#: Columns that decide the part of a row: its family's number, and another for rows without a number.
FAMILY = ("acct_number", "acct_id")


def part_of(count: int, by: tuple[str, str] = FAMILY) -> Column:
    """The part of an account row: by its family, or by another column that never changes if it has no number."""
    number, other = by
    return F.pmod(F.xxhash64(F.coalesce(norm(number), F.col(other).cast("string"))), F.lit(count)).cast("int")


def _folder(base: str) -> str:
    return f"{base.rstrip('/')}/master"


def _versions(spark: SparkSession, paths: str | list[str]) -> list[Version]:
    rows = spark.read.schema(FILE_SCHEMA).json(paths).collect() if paths else []
    return [Version(**r.asDict())._replace(parts={int(part): folder for part, folder in r.parts.items()}) for r in rows]


def newest(spark: SparkSession, base: str) -> Version | None:
    """The newest version of the master, or None before the first."""
    files = found_paths(spark, f"{_folder(base)}/version-*.json")
    return _versions(spark, files[-1])[0] if files else None


def version(spark: SparkSession, base: str, number: int) -> Version:
    """The version with a number."""
    return _versions(spark, f"{_folder(base)}/version-{number:09d}.json")[0]


def published(spark: SparkSession, base: str, run_id: str) -> Version | None:
    """The version that a run has left, if it has published one."""
    files = found_paths(spark, f"{_folder(base)}/version-*.json")
    return next((v for v in _versions(spark, files) if v.run_id == run_id), None)


def read_version(spark: SparkSession, version: Version, parts: list[int] | None = None) -> DataFrame:
    """The master as a version has it, or only some of its parts."""
    schema = StructType.fromJson(json.loads(version.columns))
    folders = [folder for part, folder in version.parts.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write_parts(rows: DataFrame, folder: str, count: int, by: tuple[str, str]) -> dict[int, str]:
    """Write rows by part and return the folder of each. A part with a very large family is written by several tasks."""
    rows.withColumn("_part", part_of(count, by)).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
    return {int(path.rpartition("=")[2]): path for path in found_paths(rows.sparkSession, f"{folder}/_part=*")}


def _publish(spark: SparkSession, base: str, version: Version) -> Version:
    """Make a version the newest. It is written aside and then renamed, which fails if the number is taken."""
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    aside = fs.Path(f"{_folder(base)}/unpublished-{uuid.uuid4().hex}.json")
    out = aside.getFileSystem(conf).create(aside, False)
    out.write(json.dumps(version._asdict()).encode())
    out.close()
    place = fs.Path(f"{_folder(base)}/version-{version.number:09d}.json")
    try:
        fs.FileContext.getFileContext(aside.toUri(), conf).rename(aside, place, spark._sc._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        raise NewerVersion(f"version {version.started_from} is no longer the newest") from error
    return version


def first_version(spark: SparkSession, base: str, accounts: DataFrame, parts: int = PARTS, by: tuple[str, str] = FAMILY) -> Version:
    """Version 0: a copy of `accounts` in parts. If `base` has a master already, its newest version is returned."""
    found = newest(spark, base)
    if found:
        return found
    folders = _write_parts(accounts, attempt_dir(base, "runs", "first"), parts, by)
    return _publish(spark, base, Version(0, None, "first", None, parts, accounts.schema.json(), folders))


def with_closes(accounts: DataFrame, audit: DataFrame) -> DataFrame:
    """Accounts with the status and close date that an audit gives them."""
    return apply_changes(accounts, audit.select("acct_id", F.col("new_status").alias("status"), F.col("new_closed_dt").alias("closed_dt")))


def publish_changes(
    spark: SparkSession,
    base: str,
    ctx: RunContext,
    start: Version,
    audit: DataFrame,
    change: Callable[[DataFrame, DataFrame], DataFrame] = with_closes,
    by: tuple[str, str] = FAMILY,
) -> Version:
    """Apply a run's changes to the version it started from, and publish the result.

    audit: a row for each changed account, with the columns in `by` and those that `change`
    reads (for closes: acct_id, new_status and new_closed_dt); all its columns are kept as the
    run's audit. change: gives the new rows for the old ones and the audit. Only the parts that
    hold audited accounts are read and written. by: as for the first version. Raises NewerVersion, and changes nothing, if another run has
    published since `start`. A run that has published before returns its version again.
    """
    done = published(spark, base, ctx.run_id)
    if done:
        return done
    append_event(spark, base, ctx, "STARTED", {"started_from": start.number})
    folder = attempt_dir(base, "runs", ctx.run_id)
    try:
        latest = newest(spark, base)
        if latest and latest.number > start.number:
            raise NewerVersion(f"version {start.number} is no longer the newest")
        audit.write.parquet(f"{folder}/audit")
        changes = spark.read.parquet(f"{folder}/audit")
        parts = [r[0] for r in changes.select(part_of(start.count, by)).distinct().collect()]
        written = _write_parts(change(read_version(spark, start, parts), changes), f"{folder}/accounts", start.count, by) if parts else {}
        version = _publish(spark, base, Version(start.number + 1, start.number, ctx.run_id, f"{folder}/audit", start.count, start.columns, start.parts | written))
    except Exception as error:
        append_event(spark, base, ctx, "FAILED", {"error": str(error), "started_from": start.number})
        raise
    append_event(spark, base, ctx, "SUCCESS", {"version": version.number, "paths": {"audit": version.audit}, "parts": parts})
    return version


def run_on_newest(spark: SparkSession, base: str, ctx: RunContext, plan: Callable[[DataFrame], DataFrame], tries: int = 5) -> Version:
    """Plan a run on the newest version and publish it, planning anew whenever another run was faster.

    plan: gives the audit of changed accounts for a master.
    """
    for left in reversed(range(tries)):
        start = newest(spark, base)
        if start is None:
            raise ValueError(f"no master under {base}")
        try:
            return publish_changes(spark, base, ctx, start, plan(read_version(spark, start)))
        except NewerVersion:
            if not left:
                raise
    raise ValueError("tries must be positive")
