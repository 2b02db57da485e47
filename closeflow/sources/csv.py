"""Quoted CSV with a header line, the exchange format of request files and review extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header and a fixed schema; nothing is inferred."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header, every field quoted and inner quotes doubled.

    Null values are written as empty fields and blanks around values are kept (the writer
    would trim them by default). Callers turn non-string columns into text first, so the
    file does not depend on writer defaults for dates and numbers.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )
