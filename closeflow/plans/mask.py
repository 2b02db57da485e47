"""Masking of CSV extracts: the first fields of every data line become random digits of the same length."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from closeflow.functions import digits_like
from closeflow.sources.csv import write_quoted_csv


def mask_csv(spark: SparkSession, src: str, dst: str, seed: int, fields: int = 4) -> list[str]:
    """Read a quoted CSV extract with a header (all fields as strings), mask its first
    `fields` columns with random digits of the same length and write them, header kept, to
    a new folder `dst`. Further fields are dropped.

    Digits come from a hash of the seed, the row key, the column name and the position.
    The row key is built from the fields that are not masked, never from a masked value or
    the file's place, so a rerun with the same rows and seed reproduces the output however
    and wherever the extract is stored.
    Returns the masked column names.
    """
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(src)
    )
    masked, rest = df.columns[:fields], df.columns[fields:]
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rest])
    out = df.select(*[digits_like(F.col(f"`{c}`"), key, seed, c).alias(c) for c in masked])
    write_quoted_csv(out, dst)
    return masked
