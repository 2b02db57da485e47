"""Export of a run's audit as a quoted UTF-8 CSV file with a header, for review off the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from closeflow.functions import ts_text
from closeflow.sources.csv import read_quoted_csv, write_quoted_csv


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: integers in decimal, timestamps as 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(ts_text(c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` as text columns to one CSV folder with a header (a new folder; never overwritten)."""
    write_quoted_csv(as_text(df), path)


def read_exported(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back, every field as a string."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return read_quoted_csv(spark, path, schema)
