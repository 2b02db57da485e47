"""Vectors of a table as matrices: usable rows, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers; false for null."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of one length as rows."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(vectors) and len(values) % len(vectors):
        raise ValueError("vectors differ in length")
    return values.reshape(len(vectors), -1)


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over a whole table of the arrays that `part` makes of its rows, a matrix at a time.

    Each task adds up its own rows, so one array a task is shuffled, and one reaches the
    driver. Its size depends on the vectors' length, not on their number. An empty table gives
    an empty array. kind: double, or long for exact sums of whole numbers.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = np.asarray(part(matrix(batch[0])))
                total = own if total is None else total + own
        if total is not None:
            places = [list(total.shape)] + [None] * (total.size - 1)
            yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel(), "shape": pa.array(places, pa.list_(pa.int64()))})

    parts = vectors.select(column).mapInArrow(add, f"place long, value {kind}, shape array<long>")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value"), F.max("shape").alias("shape")).toPandas().sort_values("place")
    return rows["value"].to_numpy().reshape(rows["shape"].iloc[0]) if len(rows) else np.zeros(0)
