"""Near-duplicate documents by DartMinHash over word shingles.

A document is a bag of 5-word shingles. Each occurrence of a shingle is a region of weight 1
into which darts are thrown: their times and coordinates follow from a hash, so equal regions
get equal darts in every document. The earliest dart of each coordinate makes the signature,
and two documents agree in a coordinate with the probability of their weighted Jaccard
similarity. Darts are only thrown up to the time by which all coordinates are likely hit, so
the work is that of reading the document, not of its length times the signature's.

Documents that agree in a whole band of coordinates are candidates, and their shingles are
compared exactly. Copies stand for one text from the start. Within a band's bucket all texts
are compared with one of them, the one that shares buckets with most texts. Such a text is
what near copies were made from, so a large group joins at the cost of its size. Texts of a
bucket that are still apart afterwards get a sketch, one bit for each coordinate of a longer
signature. Only pairs whose sketches agree about as much as similar texts' do are compared
exactly, so a family of loosely similar texts makes few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from closeflow.llm.common import settled
from closeflow.llm.components import components

#: Words of a shingle; bands and coordinates of each. At similarity 0.8 one pair in 15,000 shares no band.
SHINGLE, BANDS, ROWS = 5, 32, 6
#: Bits of a sketch, and by how many standard deviations a pair may agree less than expected; one in 30,000 is further off.
SKETCH, DEVIATIONS = 2048, 4
#: Regions whose darts are in memory together.
AT_ONCE = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def regions(text: str) -> np.ndarray:
    """A hash for every occurrence of every shingle of a text, in lower case.

    The n-th occurrence of a shingle is the same region in all texts. A text of fewer words is
    one shingle; a text without words has no region.
    """
    words = np.fromiter(map(crc32, text.lower().encode().split()), np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        hashes = _mixed(hashes * np.uint64(31) + words[i : i + n] + np.uint64(1))
    hashes.sort()
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return _mixed(hashes + occurrence.astype(np.uint64))


def signature(regions: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of `size` coordinates over the regions, at least one.

    Darts are thrown into AT_ONCE regions at a time, so long texts take no more memory.
    """
    until = (np.log(size) + 2) / len(regions)
    while True:
        each = until * size  # darts expected in each region
        n = int(each + 5 * np.sqrt(each) + 5)
        numbers = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        earliest, when = np.zeros(size, np.uint64), np.full(size, np.inf)
        for start in range(0, len(regions), AT_ONCE):
            darts = _mixed(regions[start : start + AT_ONCE, None] + numbers)
            times = np.cumsum(-np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53), axis=1) / size
            thrown = times <= until
            if thrown[:, -1].any():  # a region may have more darts up to this time
                break
            darts, times = _mixed(darts[thrown]), times[thrown]
            order = np.argsort(-times, kind="stable")
            darts, times = darts[order], times[order]
            place = darts % np.uint64(size)
            own, own_when = np.zeros(size, np.uint64), np.full(size, np.inf)
            own[place], own_when[place] = darts | np.uint64(1), times  # the last to write is the earliest
            sooner = own_when < when
            earliest[sooner], when[sooner] = own[sooner], own_when[sooner]
        else:
            if earliest.all():
                return earliest
        until *= 2


def bands(text: str) -> np.ndarray:
    """A key for each band of the signature; none for a text without words."""
    own = regions(text)
    if not len(own):
        return np.zeros(0, np.int64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature(own, BANDS * ROWS).reshape(ROWS, BANDS):
        keys = _mixed(keys * np.uint64(31) + row)
    return keys.view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(bands)


@F.pandas_udf(ArrayType(LongType()))
def _regions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: regions(text).view(np.int64))


def text_key(text: Column) -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _similar(pairs: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough."""
    side = lambda name: shingled.select(F.col("key").alias(name), F.col("regions").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    alike = shared >= threshold * (F.size("of_a") + F.size("of_b") - shared)
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b")


@F.pandas_udf(ArrayType(LongType()))
def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for rows in batches:
        yield rows.map(lambda own: np.packbits(signature(own.view(np.uint64), SKETCH) >> np.uint64(63) == 1).view(np.int64))


def _apart(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that share a band, have different roots and may be similar by their sketches.

    rows: band, key, root, bands and sketch. The texts of the most common root of each band are
    only paired with others, never looked at among themselves. A pair comes from the first band
    it shares. Bits of different regions agree by chance half of the time.
    """
    shares = rows.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = shares.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("largest"))
    rows = rows.join(largest, "band")
    left, right = rows.where(F.col("root") != F.col("largest")).alias("l"), rows.alias("r")
    once = (F.col("r.root") == F.col("r.largest")) | (F.col("l.key") < F.col("r.key"))
    differ = (1 - threshold) / 2
    most = SKETCH * differ + DEVIATIONS * (SKETCH * differ * (1 - differ)) ** 0.5
    bits = sum((F.bit_count(F.col("l.sketch")[i].bitwiseXOR(F.col("r.sketch")[i])) for i in range(SKETCH // 64)), F.lit(0))
    first = F.array_min(F.array_intersect("l.bands", "r.bands")) == F.col("l.band")
    pairs = left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.root") != F.col("r.root")) & once & (bits <= most) & first)
    return pairs.select(F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies, directly or through others.

    Reads doc_id and text; other columns are ignored. Returns for each row: doc_id, key (of its
    text), root (equal within a group), class_id (the group's smallest doc_id) and kept, true
    for the text that holds this doc_id. Texts are similar if the weighted Jaccard similarity of
    their shingles reaches `threshold`. Texts without words, null or empty, are only grouped
    with equal ones. Repeated rows share a group. An empty table gives no rows.
    """
    signed = settled(docs.select("doc_id", text_key(F.col("text")).alias("key"), _bands(F.coalesce("text", F.lit(""))).alias("bands")))
    texts = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = texts.select("key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = settled(members.join(shared, "band"))
    company = members.groupBy("key").agg(F.struct(F.sum("n").alias("n"), "key").alias("company"))
    members = members.drop("n").join(company, "key")
    centres = members.groupBy("band").agg(F.max("company")["key"].alias("centre"))
    members = settled(members.join(centres, "band").select("band", "key", "centre"))
    keyed = docs.select(text_key(F.col("text")).alias("key"), "text")
    shingled = settled(keyed.join(members.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).select("key", _regions("text").alias("regions")))
    stars = members.where(F.col("key") != F.col("centre")).select(F.col("centre").alias("a"), F.col("key").alias("b"))
    links = settled(_similar(stars, shingled, threshold))

    roots = components(links)
    placed = settled(members.join(roots, members["key"] == roots["node"], "left").select("band", "key", F.coalesce("root", "key").alias("root")))
    mixed = placed.groupBy("band").agg(F.min("root").alias("root"), F.max("root").alias("other")).where("root != other")
    open_texts = settled(placed.join(mixed.select("band"), "band", "left_semi"))
    sketched = shingled.join(open_texts.select("key").distinct(), "key", "left_semi").select("key", _sketch("regions").alias("sketch"))
    sketched = settled(sketched.join(texts.select("key", "bands"), "key"))
    more = _similar(settled(_apart(open_texts.join(sketched, "key"), threshold)), shingled, threshold)

    roots = components(links.union(more))
    grouped = signed.join(roots, signed["key"] == roots["node"], "left").select("doc_id", "key", F.coalesce("root", "key").alias("root"))
    first = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    return grouped.join(first, "root").select(
        "doc_id", "key", "root", F.col("first.doc_id").alias("class_id"), (F.struct("doc_id", "key").eqNullSafe(F.col("first"))).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns. Of repeated rows one stays."""
    groups = near_duplicates(docs, threshold).where("kept").groupBy("doc_id", "key").agg(F.count("*").alias("_times"))
    groups = groups.select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), "_times")
    kept = docs.join(groups, docs["doc_id"].eqNullSafe(F.col("_doc")) & (text_key(docs["text"]) == F.col("_key")))
    again = kept.where("_times > 1").dropDuplicates(["_doc", "_key"])
    return kept.where("_times = 1").union(again).select(*[F.col(f"`{c}`") for c in docs.columns])
