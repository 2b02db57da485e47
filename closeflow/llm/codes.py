"""Compression of vectors to short codes by codebooks, one for each part of a vector.

A part's code is the nearest entry of its codebook, found exactly without measuring all
distances. Entries are sorted by each coordinate, and a mask of 64 bits tells which entries
come before a place in that order. Two places around a coordinate give the entries within a
radius of it, by one exclusive or. The masks of all coordinates ANDed are the candidates. If
the nearest of them is within the radius, no entry outside can be nearer. Otherwise the radius
doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.matrices import summed

#: Entries of a codebook: the bits of a mask.
ENTRIES = 64


def first_radius(entries: np.ndarray) -> int:
    """Half of the typical distance between two entries, at least 1."""
    between = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(2, dtype=np.float64))
    return max(1, int(np.median(between) / 2)) if len(entries) else 1


def nearest(points: np.ndarray, entries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the index of its nearest entry, the lowest of equals, and the squared distance.

    points and entries: whole numbers, at most 64 entries.
    """
    order = np.argsort(entries, axis=0, kind="stable")
    before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
    before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
    index, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    left = np.arange(len(points))
    while len(left):
        near = points[left]
        masks = np.full(len(left), ~np.uint64(0))
        for d in range(entries.shape[1]):
            ranks = np.take_along_axis(entries[:, d], order[:, d], 0)
            low, high = (np.searchsorted(ranks, near[:, d] + by, side) for by, side in ((-radius, "left"), (radius, "right")))
            masks &= before[low, d] ^ before[high, d]
        best, at = np.full(len(left), np.iinfo(np.int64).max), np.zeros(len(left), np.int64)
        for entry in range(len(entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            far = ((near[rows] - entries[entry]) ** 2).sum(1)
            closer = far < best[rows]
            best[rows[closer]], at[rows[closer]] = far[closer], entry
        done = best <= radius * radius
        index[left[done]], error[left[done]] = at[done], best[done]
        left, radius = left[~done], radius * 2
    return index, error


def learn(vectors: DataFrame, column: str, start: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Codebooks of shape (parts, entries, length of a part), fitted to all rows.

    column: vectors of whole numbers, of one length. start: the first codebooks. In each round
    every part goes to its nearest entry, and every entry becomes the mean of its parts,
    rounded down. Entries without parts stay. An empty table leaves all as they are.
    """
    books = start
    for _ in range(rounds):
        radii = [first_radius(entries) for entries in books]

        def sums(x: np.ndarray, books: np.ndarray = books, radii: list[int] = radii) -> np.ndarray:
            out = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for part, points in enumerate(np.split(x, len(books), axis=1)):
                index, _ = nearest(points, books[part], radii[part])
                np.add.at(out[part], index, np.column_stack([points, np.ones(len(x), np.int64)]))
            return out

        total = summed(vectors, column, sums, "long")
        if total.size:
            count = total[:, :, -1:]
            books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """The code of a vector (two hex digits for each part) and its error, the summed squared distances."""
    radii = [first_radius(entries) for entries in books]

    @F.pandas_udf("code string, error long")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                yield pd.DataFrame({"code": pd.Series(dtype=str), "error": pd.Series(dtype="int64")})
                continue
            found = [nearest(points, books[part], radii[part]) for part, points in enumerate(np.split(np.stack(rows), len(books), axis=1))]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8)
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in digits], "error": sum(error for _, error in found)})

    return coded(vector)


def first_codebooks(vectors: DataFrame, column: str, by: str, parts: int) -> np.ndarray:
    """Codebooks made of the vectors with the 64 smallest values of `by`, or of all where there are fewer.

    Shape (parts, entries, length of a part). Rows equal in `by` follow each other by their
    vectors. The vectors' length must be a multiple of `parts`.
    """
    rows = [r[0] for r in vectors.orderBy(by, column).select(column).limit(ENTRIES).collect()]
    if rows and len(rows[0]) % parts:
        raise ValueError(f"vectors of length {len(rows[0])} cannot be cut into {parts} equal parts")
    return np.array(rows, np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2) if rows else np.zeros((parts, 0, 0), np.int64)
