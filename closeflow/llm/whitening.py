"""Whitening of embeddings: uncorrelated components of variance one.

The scatter of the centred vectors is summed by tasks. Its pivoted Cholesky factor is small,
and its columns are made orthogonal by one-sided Jacobi rotations. The factor times its own
transpose is the covariance, so the rotated columns' squared norms are its eigenvalues, and
the columns, scaled to length one, its eigenvectors. Even small eigenvalues keep their digits,
since the covariance itself is never rotated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.matrices import summed

EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """Vectors fitted, their sums by dimension, components as columns, and by component its
    eigenvalue and share of the whole variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor f with f @ f.T = a, of as many columns as a's rank. Rows are in a's order."""
    left, factor, order = a.diagonal().copy(), np.zeros_like(a), np.arange(len(a))
    least = len(a) * EPS * left.max(initial=0)
    for k in range(len(a)):
        p = k + int(left[order[k:]].argmax())
        order[[k, p]] = order[[p, k]]
        pivot, rest = order[k], order[k + 1 :]
        if left[pivot] <= least:
            return factor[:, :k]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (a[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated, two at a time, until all are orthogonal.

    In every step each column meets one other, so a step is one matrix operation.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    ring = np.arange(columns.shape[1])
    half, turned = len(ring) // 2, True
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            i, j = ring[:half], ring[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            p, q, dot = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            open_ = np.abs(dot) > len(factor) * EPS * np.sqrt(p * q)
            slope = (q - p) / (2 * np.where(open_, dot, 1))
            tangent = np.where(open_, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            turned |= bool(open_.any())
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return columns[:, : factor.shape[1]]


def fit(vectors: DataFrame, column: str, most: int = 32) -> Whitening:
    """Learn at most `most` components from all rows, largest eigenvalue first.

    column: vectors of one length with finite components only (see `matrices.finite`). Whole
    numbers are summed exactly. Repeated rows count each. There are fewer components where the
    vectors vary in fewer directions, and none for an empty table or equal vectors.
    """
    whole = vectors.schema[column].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    counted = summed(vectors, column, lambda x: np.append(x.sum(0), len(x)), "long" if whole else "double")
    if not len(counted):
        return Whitening(0, counted, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums, rows = counted[:-1], int(counted[-1])
    means = sums / rows
    covariance = summed(vectors, column, lambda x: (x - means).T @ (x - means)) / rows
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    values = (rotated**2).sum(0)
    first = np.argsort(-values, kind="stable")[:most]
    return Whitening(rows, sums, rotated[:, first] / np.sqrt(values[first]), values[first], values[first] / np.trace(covariance))


def whiten(vector: Column, learnt: Whitening) -> Column:
    """The components of a vector, each over its standard deviation."""
    means, to = learnt.sums / max(learnt.rows, 1), learnt.components / np.sqrt(learnt.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows) - means) @ to) if len(rows) else [], dtype=object)

    return project(vector)


def identity_error(vectors: DataFrame, column: str, learnt: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""
    if not len(learnt.eigenvalues):
        return 0.0
    means, to = learnt.sums / learnt.rows, learnt.components / np.sqrt(learnt.eigenvalues)
    covariance = summed(vectors, column, lambda x: ((x - means) @ to).T @ ((x - means) @ to)) / learnt.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())
