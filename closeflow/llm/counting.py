"""Token counts of whole texts, huge ones in overlapping chunks.

A chunk is encoded without what surrounds it, so tokens near its ends may be wrong. Two
neighbouring chunks overlap, and they are spliced behind a token that both have in the same
place. That splice is exact. Byte-pair encoding merges the best pair of neighbours again and
again. Say the common token covers [p, q). The first chunk shows that nothing merges across
p, given what lies left of q; the second that nothing merges across q, given what lies right
of p. The first merge across either place in the whole text would have happened in one of the
chunks too, so there is none, and both places are token boundaries of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once, and by which neighbouring chunks overlap at first.
CHUNK, OVERLAP = 32_768, 256


def _tokens(chunk: dict, start: int, order: range, within: range) -> dict[tuple[int, int, int], int]:
    """Index of the tokens that begin within a range of the text, by (id, begin, end).

    chunk: ids and offsets of a chunk that begins at `start`, looked at in this order until
    a token is outside the range.
    """
    found = {}
    for i in order:
        begin, end = chunk["offsets"][i]
        if begin + start not in within:
            break
        if 0 < begin < end:  # the first token holds the space added before a text
            found[chunk["ids"][i], begin + start, end + start] = i
    return found


def count_tokens(model, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text by a sentencepiece model, as if it were encoded at once."""
    if len(text) <= chunk:
        return len(model.encode(text))
    encode = lambda start, end: model.encode(text[start:end], return_type="offset_mapping")
    total, done, start, end = 0, 0, 0, chunk
    left = encode(start, end)
    while end < len(text):
        width, common = overlap, None
        while not common and width < end - start:
            begin, shared = end - width, range(end - width, end)
            right = encode(begin, end + chunk)
            ours = _tokens(left, start, range(len(left["ids"]) - 1, -1, -1), shared)
            theirs = _tokens(right, begin, range(len(right["ids"])), shared)
            common = ours.keys() & theirs.keys()
            width *= 2
        if common:
            splice = min(common, key=lambda token: token[1])
            total += ours[splice] + 1 - done
            left, done, start = right, theirs[splice] + 1, begin
        else:  # not one common token: take both chunks as one
            left = encode(start, end + chunk)
        end += chunk
    return total + len(left["ids"]) - done


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every document.

    Reads doc_id and text; other columns are ignored. vocabulary: path of a sentencepiece
    .model file. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit`
    tokens). Null and empty texts have none. Repeated rows are counted each; an empty table
    gives no rows.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for texts in batches:
            yield texts.map(lambda text: count_tokens(model, text)).astype("int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
