"""Sharding by a weighted hash tree.

Shards hang in racks, and racks in regions. A document descends from the regions to one
rack and one shard. At every level each child draws a number from a hash of the document
key and the child's name, divides it by the weight below that child, and the smallest wins.
So a child takes a share in proportion to its weight, and a change of weight moves documents
only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import running_total, unit_draw


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_fleet(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """`shards` equal shards, filling racks and then regions in order."""
    return [Shard(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def grown(fleet: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The fleet with one more shard in a region of its own, so that documents move only to it."""
    return [*fleet, Shard(*(max(s[i] for s in fleet) + 1 for i in range(3)), weight)]


def _draw(level: str, key: Column, children: dict[int, tuple[float, Column]]) -> Column:
    """What the winning child holds. children: its weight and what it holds, by number."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    times = {c: -F.log(unit_draw(key, F.lit(f"{level}{c}"))) / F.lit(w) for c, (w, _) in children.items()}
    winner = F.array_min(F.array(*[F.struct(t.alias("t"), F.lit(c).alias("c")) for c, t in times.items()]))["c"]
    out = F.lit(None)
    for c, (_, held) in children.items():
        out = F.when(winner == c, held).otherwise(out)
    return out


def shard_of(key: Column, fleet: Sequence[Shard]) -> Column:
    """The shard of a key. Equal keys, and all null keys, share a shard. Shards of weight 0 get none."""
    live = sorted(s for s in fleet if s.weight > 0)
    if not live:
        raise ValueError("no shard has a positive weight")
    key = F.coalesce(F.xxhash64(key), F.lit(0))
    regions = {}
    for region, in_region in groupby(live, lambda s: s.region):
        racks = {}
        for rack, in_rack in groupby(in_region, lambda s: s.rack):
            held = {s.shard: (s.weight, F.lit(s.shard)) for s in in_rack}
            racks[rack] = (sum(w for w, _ in held.values()), _draw("shard", key, held))
        regions[region] = (sum(w for w, _ in racks.values()), _draw("rack", key, racks))
    return _draw("region", key, regions).cast("int")


def shard_documents(docs: DataFrame, fleet: Sequence[Shard], more: Sequence[Shard]) -> DataFrame:
    """Place every document, number the documents of each shard, and tell where `more` shards would place it.

    Reads doc_id and text and returns doc_id, size (UTF-8 bytes of the text and 1 for its
    end), text_crc32, law, shard, slot (from 0 in each shard, without gaps) and grown_shard;
    other columns are ignored. A null text counts as empty. Repeated rows lie in one shard
    with a slot each. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), fleet).alias("shard"),
        shard_of(F.col("doc_id"), more).alias("grown_shard"),
    )
    numbered = running_total(placed, ["shard"], ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
