"""Preference pairs as training text.

A pair is a chosen and a rejected conversation. The turns both begin with are the prompt and
are rendered once; what follows is rendered for each side, with the spans that carry loss:
the assistant's words and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn. Inside a text they are broken up, so that no text can end its own turn.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_(?:start|end)\|>)", "< |")


def _completion(turns: Column) -> Column:
    """Text of turns, and the spans (start, end) in code points that carry loss."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(done["text"], F.lit(OPEN), turn["role"], F.lit("\n"))
        body = F.concat(head, turn["text"], F.lit(CLOSE))
        span = F.struct(F.length(head).alias("start"), F.length(body).alias("end"))
        loss = F.when(turn["role"] == "assistant", F.array_append(done["loss"], span)).otherwise(done["loss"])
        return F.struct(F.concat(body, F.lit("\n")).alias("text"), loss.alias("loss"))

    return F.aggregate(turns, start, add)


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Render each pair of conversations as one prompt and two completions.

    turns: pair_id, chosen (true or false), turn, role and text; other columns are ignored.
    Returns pair_id, n_shared (turns of the prompt), prompt, chosen and rejected, each with its
    text and loss spans. Turns follow each other by their number, then role and text. The
    conversations share a turn if role and text are equal; a null text counts as empty and a
    null role as user. Repeated rows count once. If one side is missing or continues the other,
    its completion is empty. Rows without pair_id or side belong to no pair and give no row.
    A task holds one pair at a time.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), _plain(F.col("text")).alias("text"))
    rows = turns.where(F.col("pair_id").isNotNull() & F.col("chosen").isNotNull()).select("pair_id", "chosen", said.alias("said")).distinct()
    side = lambda chosen: F.sort_array(F.collect_list(F.when(F.col("chosen") == chosen, F.col("said"))))
    pairs = rows.groupBy("pair_id").agg(side(True).alias("_chosen"), side(False).alias("_rejected"))
    bare = lambda c: F.transform(c, lambda t: F.struct(t["role"], t["text"]))
    equal = F.zip_with(bare("_chosen"), bare("_rejected"), lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = F.coalesce(F.array_position(equal, False) - 1, F.lit(0))
    shared = F.when(F.array_position(equal, False) == 0, F.size(equal)).otherwise(shared).cast("int")
    pairs = pairs.withColumn("n_shared", shared)
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))
    return pairs.select(
        "pair_id",
        "n_shared",
        _completion(F.slice("_chosen", F.lit(1), F.col("n_shared")))["text"].alias("prompt"),
        _completion(rest("_chosen")).alias("chosen"),
        _completion(rest("_rejected")).alias("rejected"),
    )
