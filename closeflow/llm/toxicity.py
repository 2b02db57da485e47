"""Toxicity scores by a factorization machine over hashed terms.

A document's terms are its words and their beginnings, lower case, each hashed to a number.
Terms that say something about the label form the model. Each has a weight, and a short
vector whose product with another term's vector is the weight of the pair, so an insult can
count more beside the mention of a group than alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import settled, unit_draw

#: Word beginnings that count as terms beside whole words, in characters.
BEGINNINGS = (4, 5, 6, 8)
#: Chi-square from which a term tells the labels apart; chance gives none so clear among a million terms.
CLEAR = 30
#: Terms are told apart by this many bits of their hash.
BITS = 24
_LETTERS = re.compile(r"[^\W\d_]+")


class Machine(NamedTuple):
    """terms: rising hashes; weights and vectors: of each; bias: of every document."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, docs: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """Chance of label 1 for `n` documents, of which document docs[i] has the term at places[i]."""
        return 1 / (1 + np.exp(-np.clip(self.bias + self.parts(docs, places, n)[0], -30, 30)))

    def parts(self, docs: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The weight of all terms and pairs of each document, and the sum of its terms' vectors."""
        own = self.vectors[places]
        sums = np.column_stack([np.bincount(docs, v, n) for v in own.T])
        single = np.bincount(docs, self.weights[places] - (own**2).sum(1) / 2, n)
        return single + (sums**2).sum(1) / 2, sums


def terms_of(text: str) -> set[int]:
    """Hashed terms of a text."""
    words = set(_LETTERS.findall(text.lower()))
    parts = words.union(*({w[:n] for w in words} for n in BEGINNINGS))
    return {crc32(p.encode()) >> (32 - BITS) for p in parts}


def fit(docs: np.ndarray, places: np.ndarray, labels: np.ndarray, terms: np.ndarray, factors: int = 4, steps: int = 300, decay: float = 1e-3) -> Machine:
    """Fit by gradient steps on the logistic loss over all documents, each label weighing half.

    Document docs[i] has the term at places[i], so the work follows the terms that documents have.
    """
    draw = np.random.default_rng(7)
    n, k = len(labels), len(terms)
    values = [np.zeros(k), draw.normal(0, 0.01, (k, factors)), np.zeros(1)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    for step in range(1, steps + 1):
        weights, vectors, bias = values
        total, sums = Machine(terms, weights, vectors, bias[0]).parts(docs, places, n)
        off = (1 / (1 + np.exp(-np.clip(bias[0] + total, -30, 30))) - labels) * share
        by_term = np.bincount(places, off[docs], k)
        by_factor = np.column_stack([np.bincount(places, x, k) for x in (off[:, None] * sums)[docs].T])
        grads = [by_term + decay * weights, by_factor - by_term[:, None] * vectors + decay * vectors, np.array([off.sum()])]
        for v, g, m, s in zip(values, grads, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Machine(terms, values[0], values[1], float(values[2][0]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Machine | None:
    """Learn from about `sample` labelled documents, drawn by a hash of their id.

    labels: doc_id and toxic (0 or 1), rows to learn from. Every term that clearly tells the
    labels apart in the sample (by chi-square) enters the model. Rows that repeat a labelled
    document are learnt each, other columns are ignored. Null if the labels are all alike, if no
    term tells them apart, or if there are none.
    """
    labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = labels.agg(F.count("*")).first()[0]
    drawn = labels.where(unit_draw(F.col("doc_id"), F.lit("sample")) * known <= sample)

    @F.pandas_udf("array<int>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: list(terms_of(text)))

    rows = settled(docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", terms(F.coalesce("text", F.lit(""))).alias("terms")))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    toxic, clean = float(sizes[1]), float(sizes[0])
    seen = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    both = F.col("a") + F.col("b")
    due = both * toxic / (toxic + clean)
    clear = (F.col("a") - due) ** 2 / due * (toxic + clean) / clean
    chosen = seen.where((both >= 3) & (clear > CLEAR)).select("term").collect()
    order = np.array(sorted(r["term"] for r in chosen), np.int64)
    if not len(order):
        return None

    @F.pandas_udf("array<int>")
    def known_places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(lambda own: np.searchsorted(order, own[np.isin(own, order)]))

    picked = rows.select("toxic", known_places("terms").alias("places")).toPandas()
    sizes = picked["places"].map(len).to_numpy()
    return fit(np.repeat(np.arange(len(picked)), sizes), np.concatenate(picked["places"]).astype(np.int64), picked["toxic"].to_numpy(), order)


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """Score the whole text of every document, adding `_toxic` (0 to 1) to its columns.

    Null and empty texts have no terms and get the model's base rate; without a model all get 0.
    Repeated rows are scored each; a column named `_toxic` is replaced. An empty table gives no rows.
    """
    if machine is None:
        return docs.withColumn("_toxic", F.lit(0.0))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        place = {int(t): i for i, t in enumerate(machine.terms)}
        for texts in batches:
            own = [[place[t] for t in terms_of(text) & place.keys()] for text in texts]
            docs = np.repeat(np.arange(len(own)), [len(x) for x in own])
            yield pd.Series(machine.score(docs, np.array([i for x in own for i in x], np.int64), len(own)))

    return docs.withColumn("_toxic", scores(F.coalesce("text", F.lit(""))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning, a fifth of all."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
