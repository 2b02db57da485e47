"""Connected components of a graph whose nodes and edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import unit_draw, written


def components(edges: DataFrame) -> DataFrame:
    """node and root of every node that has an edge; nodes are connected if their roots are equal.

    edges: a and b, not null. In every round each node hooks to the neighbour with the
    smallest draw, if that is smaller than its own, and hooked nodes become one. The draws
    change with the round, so paths shrink by a constant factor and stars at once; rounds
    grow with the logarithm of the largest component. Sums are made before rows move, so a
    node with very many edges is no burden for one task.
    """
    edges = written(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))

    def moved(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != column]
        return rows.join(hooks, F.col(column) == F.col("at"), "left").select(*others, F.coalesce("to", column).alias(column))

    rounds = []
    while not edges.isEmpty():
        ranked = lambda node, turn=len(rounds): F.struct(unit_draw(F.col(node), F.lit(turn)).alias("draw"), F.col(node).alias("id"))
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy("a").agg(F.min(ranked("b")).alias("best")).select(F.col("a").alias("at"), F.least("best", ranked("a"))["id"].alias("to"))
        hooks = written(hooks.where(F.col("at") != F.col("to")))
        edges = written(moved(moved(edges, "a", hooks), "b", hooks).where(F.col("a") != F.col("b")).distinct())
        rounds.append(hooks)
    for hooks in rounds:
        nodes = moved(nodes, "root", hooks)
    return written(nodes)
