"""Near-duplicate embeddings by dual traversal of cover trees.

All pairs of vectors with one label and a cosine of at least a threshold are found exactly.
On the unit sphere that cosine is a distance, the reach. Vectors lie in cells around centres
drawn from a bounded sample, and large cells in blocks. Two cells whose centres are further
apart than both radii and the reach hold no pair. The blocks of the others are compared in
tasks of bounded size. Each block becomes a cover tree: nested levels of nodes with halving
radii. The traversal descends both trees together and leaves out pairs of nodes that are
further apart than their radii and the reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import settled, unit_draw
from closeflow.llm.components import components

#: Vectors of a block, centres of all labels together, and node pairs this small are compared at once.
BLOCK, CENTRES, LEAF = 2048, 4096, 4096
#: Distances are compared with this much room, so that rounding prunes no pair.
ROOM = 1e-6


class Node(NamedTuple):
    centre: int
    members: np.ndarray
    radius: float
    level: float


def split(vectors: np.ndarray, node: Node) -> list[Node]:
    """The children of a node, which cover its members within half its level."""
    level, left, children = node.level / 2, node.members, []
    while len(left):
        far = np.sqrt(np.maximum(0, 2 - 2 * vectors[left] @ vectors[left[0]]))
        near = far <= level
        near[0] = True
        children.append(Node(int(left[0]), left[near], float(far[near].max()), level))
        left = left[~near]
    return children


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices into a and b of all pairs of unit vectors with at least this cosine."""
    reach, found = np.sqrt(2 - 2 * threshold) + ROOM, []
    root = lambda x: Node(0, np.arange(len(x)), 2.0, 2.0)
    waiting = [(split(a, root(a)), split(b, root(b)))] if len(a) and len(b) else []
    while waiting:
        ours, theirs = waiting.pop()
        cosines = a[[n.centre for n in ours]] @ b[[n.centre for n in theirs]].T
        radii = np.add.outer([n.radius for n in ours], [n.radius for n in theirs])
        for i, j in np.argwhere(np.sqrt(np.maximum(0, 2 - 2 * cosines)) <= reach + radii):
            x, y = ours[i], theirs[j]
            if len(x.members) * len(y.members) <= LEAF or max(x.level, y.level) < reach / 4:
                for part in np.array_split(x.members, len(x.members) * len(y.members) // 1_000_000 + 1):
                    p, q = np.nonzero(a[part] @ b[y.members].T >= threshold)
                    found.append((part[p], y.members[q]))
            else:
                waiting.append((split(a, x), split(b, y)))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector in one pair of blocks, and an edge to the first vector of its group here."""
        sides = [rows[rows["side"] == s] for s in (0, 1)]
        ours, theirs = sides if len(sides[1]) else (sides[0], sides[0])
        if not len(ours):
            return pd.DataFrame({"key": [], "links": [], "root": []}).astype("int64")
        i, j = linked(np.stack(ours["vector"]), np.stack(theirs["vector"]), threshold)
        a, b = ours["key"].to_numpy()[i], theirs["key"].to_numpy()[j]
        a, b, weight = a[a != b], b[a != b], theirs["copies"].to_numpy()[j][a != b]
        if len(sides[1]):  # the other block's vectors get their links too
            a, b, weight = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([weight, ours["copies"].to_numpy()[i]])
        keys, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        own, other = places[: len(a)], places[len(a) :]
        roots = np.arange(len(keys))
        while True:
            least = roots.copy()
            np.minimum.at(least, own, roots[other])
            least = least[least]
            if (least == roots).all():
                break
            roots = least
        return pd.DataFrame({"key": keys, "links": np.bincount(own, weight, len(keys)).astype("int64"), "root": keys[roots]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label by their cosine, and group them.

    Reads vec_id, embedding and label; other columns are ignored. Returns for each row: vec_id,
    n_links (other rows linked with it), component_id (smallest vec_id reachable by links) and
    kept (whether that is its own). A vector that is null, empty or zero, that holds a null, NaN
    or infinite component, or whose label is null links with nothing. Equal vectors are compared
    once and count each. Vectors of one label have one length. An empty table gives no rows.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    keyed = vectors.select("vec_id", "label", F.when(usable, F.transform(values, lambda x: x / norm)).alias("vector"))
    distinct = settled(keyed.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("key"), F.count("*").alias("copies")))

    total = distinct.count()
    share = min(1 / BLOCK, CENTRES / max(total, 1))
    centres: dict[object, list] = {}
    for row in distinct.where(unit_draw(F.col("key"), F.lit("centre")) < share).select("label", "vector").orderBy("key").collect():
        centres.setdefault(row["label"], []).append(row["vector"])

    @F.pandas_udf("cell int, far double")
    def nearest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for labels, rows in batches:
            out = pd.DataFrame({"cell": 0, "far": 2.0}, index=labels.index).astype({"cell": "int32"})
            for label, at in labels.groupby(labels).groups.items():
                if label in centres:
                    cosines = np.stack(rows[at]) @ np.array(centres[label]).T
                    out.loc[at, "cell"] = cosines.argmax(1).astype("int32")
                    out.loc[at, "far"] = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(1)))
            yield out

    placed = settled(distinct.withColumn("at", nearest("label", "vector")).select("*", "at.cell", "at.far").drop("at"))
    cells = placed.groupBy("label", "cell").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    @F.pandas_udf("double")
    def between(labels: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        far = lambda label, i, j: float(np.linalg.norm(np.subtract(centres[label][i], centres[label][j]))) if label in centres else 0.0
        return pd.Series([far(*x) for x in zip(labels, a, b, strict=True)], dtype="float64")

    other = cells.select("label", *[F.col(c).alias(f"{c}_b") for c in ("cell", "radius", "blocks")])
    reach = float(np.sqrt(2 - 2 * threshold)) + ROOM
    near = cells.join(other, "label").where("cell <= cell_b").where(between("label", "cell", "cell_b") <= F.col("radius") + F.col("radius_b") + reach)
    number = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    pairs = near.withColumn("block", number("blocks")).withColumn("block_b", number("blocks_b")).where("cell < cell_b or block <= block_b")
    pairs = pairs.withColumn("pair", F.struct("label", "cell", "block", "cell_b", "block_b"))
    same = (F.col("cell") == F.col("cell_b")) & (F.col("block") == F.col("block_b"))
    sides = pairs.select("label", "cell", "block", "pair", F.lit(0).alias("side")).union(
        pairs.where(~same).select("label", F.col("cell_b"), F.col("block_b"), "pair", F.lit(1))
    )
    blocks = placed.join(cells.select("label", "cell", "blocks"), ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    dealt = blocks.join(sides, ["label", "cell", "block"]).select("pair", "side", "key", "copies", "vector")
    found = settled(dealt.groupBy("pair").applyInPandas(_compare(threshold), "key long, links long, root long"))

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    smallest = groups.groupBy("root").agg(F.min("node").alias("component_id"))
    known = distinct.join(links, "key", "left").join(groups.join(smallest, "root").withColumnRenamed("node", "key"), "key", "left")
    known = known.select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )
    rows = keyed.join(known, ["label", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))
