"""Mixing sources to target weights by entropy balancing.

Of all document rates that meet the word targets, entropy balancing takes those closest to
the corpus as it is, in relative entropy weighted by document size. Its convex dual has one
multiplier for each constrained value, and a document's rate is the exponential of the sum
of its multipliers. Newton steps find them: every round sums the tilted words of each value
on the cluster and moves its multiplier by (target - words) / words, the gradient over the
curvature. The rates are then rounded into whole copies, so that every cell of the mix
(documents with equal constrained values) takes its words to within half a document where
its sizes allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeflow.llm.common import settled, slices, spread, unit_draw, unused, word_count

#: A document above this part of its cell counts as large; a cell has fewer than 1/LARGE of them.
LARGE = 0.01
#: A rate this close below a whole number counts as that number.
ROUNDING = 1e-6


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Word targets of sources. sizes: source, words, one row a source. Adds target.

    Sources in code point order, null last, weigh `weights`, repeating, and share the words
    of all. No target exceeds `cap` times its source; what lies above is shared by weight
    among the others. Sources capped are those with the least room for their weight, so one
    pass in that order finds the common level of the rest.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))).cast("int") + 1)
    ranked = sizes.withColumn("_weight", weight).withColumn("_most", F.col("words") * F.lit(float(cap)))
    earlier = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("words").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    level = ranked.withColumn("_level", left / open_weight)
    free = F.min(F.when(F.col("_most") >= F.col("_level") * F.col("_weight"), F.struct(F.col("_most") / F.col("_weight"), "_level"))).over(everything)
    level = level.withColumn("_level", free["_level"])
    target = F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return level.withColumn("target", target).drop("_weight", "_most", "_level")


def balance(cells: DataFrame, margins: dict[str, str], tolerance: float = 1e-9, rounds: int = 60) -> DataFrame:
    """Add rate to cells (one row for each combination of constrained values, with its words).

    margins: by column, the column with the target of its value. Values are constrained
    column by column in turn. Ends when every target is met to `tolerance`. Raises an error
    if one is still missed after `rounds`, as when targets of several columns contradict each other. A value
    whose target or words are 0 gets rate 0.
    """
    out = F.least(*[F.when(F.col(t) > 0, 1).otherwise(0) for t in margins.values()], F.when(F.col("words") > 0, 1).otherwise(0)) == 0
    cells = cells.withColumn("_tilt", F.when(out, F.lit(None)).otherwise(F.lit(0.0)))
    for _ in range(rounds):
        off = F.lit(0.0)
        for column, target in margins.items():
            tilted = F.sum(F.col("words") * F.exp("_tilt")).over(Window.partitionBy(column))
            cells = cells.withColumn("_step", (F.col(target) - tilted) / tilted)
            off = F.greatest(off, F.abs("_step"))
            cells = cells.withColumn("_off", off).withColumn("_tilt", F.col("_tilt") + F.least("_step", F.lit(2.0)))
            off = F.col("_off")
        cells = settled(cells)
        worst = cells.agg(F.max("_off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    else:
        raise ValueError(f"the targets contradict each other: after {rounds} rounds one is still missed by {worst:.1%}")
    return cells.withColumn("rate", F.coalesce(F.exp("_tilt"), F.lit(0.0))).drop("_tilt", "_step", "_off")


def _settle(part: Column):
    """One step over a cell's large documents, largest first: take one more copy if that brings
    the words taken closest to the words due."""

    def step(done: Column, doc: Column) -> Column:
        due = done["due"] + part * doc["size"]
        take = done["taken"] + doc["size"] / 2.0 <= due
        return F.struct(
            due.alias("due"),
            F.when(take, done["taken"] + doc["size"]).otherwise(done["taken"]).alias("taken"),
            F.when(take, F.concat(done["draws"], F.array(doc["draw"]))).otherwise(done["draws"]).alias("draws"),
        )

    return step


def rounding(sized: DataFrame, cells: DataFrame) -> DataFrame:
    """Add to each cell which of its documents get one copy more than the whole part of its rate.

    sized: key, size and draw (in (0, 1)) of every document. cells: key, words and rate.
    Adds whole (copies for all), large (draws of the large documents that get one more) and
    cut (the others get one more up to this draw). Large documents are settled one by one;
    a cell has fewer than 1/LARGE of them. The others follow in order of their draw until the
    cell has its words: sums over ranges of draws find the range in which that happens, and
    only the rows of that range are sorted.
    """
    whole = F.floor(F.col("rate") + ROUNDING)
    cells = cells.withColumn("whole", whole).withColumn("_part", F.greatest(F.col("rate") - whole, F.lit(0.0)))
    rows = sized.join(spread(cells.select("key", "words", "_part")), "key")
    is_large = F.col("size") > F.col("words") * LARGE

    start = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"), F.array().cast("array<double>").alias("draws"))
    settled = (
        rows.where(is_large)
        .groupBy("key", "_part")
        .agg(F.collect_list(F.struct(F.col("size").cast("double").alias("size"), "draw")).alias("_docs"))
        .withColumn("_done", F.aggregate(F.sort_array("_docs", asc=False), start, _settle(F.col("_part"))))
        .select("key", F.col("_done.taken").alias("_taken"), F.col("_done.draws").alias("large"))
    )
    cells = cells.join(settled, "key", "left").withColumn("_rest", F.col("_part") * F.col("words") - F.coalesce("_taken", F.lit(0.0)))

    n = slices(sized)
    others = rows.where(~is_large).select("key", "size", "draw", F.floor(F.col("draw") * n).alias("_range"))
    ranges = others.groupBy("key", "_range").agg(F.sum("size").alias("_sum"))
    by_range = Window.partitionBy("key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_start", F.coalesce(F.sum("_sum").over(by_range), F.lit(0))).join(cells.select("key", "_rest"), "key")
    below = ranges.where(F.col("_start") + F.col("_sum") <= F.col("_rest"))
    reached = ranges.where((F.col("_start") <= F.col("_rest")) & (F.col("_rest") < F.col("_start") + F.col("_sum")))
    by_draw = Window.partitionBy("key").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = (
        others.join(reached.select("key", "_range", "_start", "_rest"), ["key", "_range"])
        .withColumn("_sum", F.sum("size").over(by_draw))
        .where(F.col("_start") + F.col("_sum") - F.col("size") / 2.0 <= F.col("_rest"))
    )
    cuts = (
        below.select("key", ((F.col("_range") + 1) / n).alias("cut"))
        .union(within.select("key", F.col("draw").alias("cut")))
        .groupBy("key")
        .agg(F.max("cut").alias("cut"))
    )
    return cells.join(cuts, "key", "left").withColumn("cut", F.coalesce("cut", F.lit(0.0))).drop("_part", "_taken", "_rest")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Add to every document how often the mix takes it.

    Reads doc_id, text and source. Keeps all columns and adds a struct `_mix` of size (words),
    source_size, target (words of its source) and copies. Null texts have no words; null is
    a source of its own. Rows with equal doc_id are taken equally often where they are equally
    large. A document without words adds none, however often it is taken. An empty table
    gives no rows. Columns with the names used inside are kept.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    draw = unit_draw(F.col("doc_id"), F.lit("mix"))
    sized = settled(docs.select("source", key.alias("key"), word_count(F.col("text")).alias("size"), draw.alias("draw")))
    sizes = sized.groupBy("source", "key").agg(F.sum("size").alias("words"))
    cells = balance(source_targets(sizes, weights, cap), {"key": "target"})
    own_key, own_cell = unused(docs, "_key"), unused(docs, "_cell")
    cell = rounding(sized.drop("source"), cells).select(F.col("key").alias(own_key), F.struct("words", "target", "whole", "large", "cut").alias(own_cell))
    size = word_count(F.col("text"))
    large = F.coalesce(F.array_contains(f"{own_cell}.large", draw), F.lit(False))
    one_more = F.when(size > F.col(f"{own_cell}.words") * LARGE, large).otherwise(draw <= F.col(f"{own_cell}.cut"))
    copies = F.least(F.col(f"{own_cell}.whole") + one_more.cast("int"), F.lit(int(cap)))
    mixed = F.struct(size.alias("size"), F.col(f"{own_cell}.words").alias("source_size"), F.col(f"{own_cell}.target").alias("target"), copies.cast("long").alias("copies"))
    return docs.withColumn(own_key, key).join(spread(cell), own_key).withColumn("_mix", mixed).drop(own_key, own_cell)


def repeat(mixed: DataFrame) -> DataFrame:
    """The mix as documents: each as many times as it is taken."""
    times = F.when(F.col("_mix.copies") > 0, F.sequence(F.lit(1).cast("long"), F.col("_mix.copies")))
    return mixed.withColumn("_copy", F.explode(times)).drop("_mix", "_copy")
