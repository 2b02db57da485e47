"""Column expressions and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the ASCII line and tab controls.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_draw(*cols: Column) -> Column:
    """A number in (0, 1) that depends only on the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def unused(df: DataFrame, name: str) -> str:
    """A column name that `df` does not have yet."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def slices(df: DataFrame) -> int:
    """How many slices to deal one large group into: as many as the session shuffles to."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the same group that come earlier.

    A group is dealt into slices by a hash of `order`, and rows follow each other by slice,
    then by `order`. Each slice is summed on its own and starts from the total of the slices
    before it, so no task holds a whole group. Rows that are equal in `order` follow each
    other in any order. `group` columns must not be null.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices(rows)))).withColumn("_value", value)
    keys = [*group, "_slice"]
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy(*group).orderBy("_slice").rowsBetween(*earlier)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_start"))
    )
    return (
        rows.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, keys)
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_slice", "_value", "_start")
    )


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is the one in spark.checkpoint.dir. Where that is not set, it lies in the warehouse folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder, where a lost executor takes nothing with it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, written to a new Parquet table in the shared folder and read again."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Steps:
    """Tables written to the shared folder in steps, where each step needs only the last ones."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, []

    def written(self, df: DataFrame) -> DataFrame:
        """The same rows, written to a new table and read again. What was shuffled for it does not stay on disk."""
        path = f"{shared_folder(self._spark)}/table-{uuid4().hex}"
        name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self._spark.conf.get(name)
        self._spark.conf.set(name, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(name, before)
        self._made.append(path)
        return self._spark.read.parquet(path)

    def keep_last(self, tables: int) -> None:
        """Remove the tables written here except for the last ones."""
        while len(self._made) > tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(0))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame, most: int = 10_000) -> DataFrame:
    """The same rows, computed once and sent to all tasks of a join if there are at most `most`.

    So the other side stays where it is, however many of its rows share a key. More rows are
    joined by shuffle.
    """
    df = settled(df)
    return F.broadcast(df) if df.count() <= most else df
