"""Packing documents into training sequences by dynamic programming, in their order.

The documents of a partition form one stream of tokens, each document closed by an end
token. Windows of at most `length` tokens cut the stream. Cuts lie at document ends, at
sentence ends, or in the middle of long sentences, and cost nothing, a little, or much.
The best cuts minimise padding plus these costs. The cheapest way to end at a cut follows
from the cheapest earlier cut within reach, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from closeflow.llm.words import WordIds, small_batches

#: Cost of a cut in padding tokens.
SENTENCE_CUT, ANY_CUT = 8, 128
#: A cut is allowed at least this often (or `length`, if less), and the stream is packed in blocks of so many tokens.
STRIDE, BLOCK = 256, 1_000_000


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Indices of the cuts that minimise padding and costs.

    places: rising token positions where a cut is allowed, at most `length` apart, from the
    start of the stream to its end. The last cut is less than `length` before the end; what
    follows it is not counted.
    """
    at, cost = places.tolist(), costs.tolist()
    total, before, queue = [0] * len(at), [0] * len(at), deque([0])
    keys = [at[0]] * len(at)
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = before[j] = queue[0]
        total[j] = keys[i] + length - at[j] + cost[j]
        key = keys[j] = total[j] + at[j]
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    j = min((j for j in range(len(at) - 1, -1, -1) if at[-1] - at[j] < length), key=total.__getitem__) if at[-1] >= length else 0
    cuts = []
    while j:
        cuts.append(j)
        j = before[j]
    return [0, *reversed(cuts)]


class _Stream:
    """Documents waiting to be cut: their ids, ends, total tokens and tokens already gone."""

    def __init__(self, schema: pa.Schema, length: int, sentence_end: np.ndarray, first: int):
        self.schema, self.length, self.sentence_end, self.sequence = schema, length, sentence_end, first
        self.docs, self.ids, self.gone, self.total, self.waiting = [], [], [], [], 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self.ids.append(ids)
        self.gone.append(0)
        self.total.append(len(ids))
        self.waiting += len(ids)

    def cut(self, last: bool) -> pa.RecordBatch:
        ids, ends = np.concatenate(self.ids), np.cumsum([len(x) for x in self.ids])
        cost = np.full(len(ids) + 1, -1, np.int32)
        cost[:: min(STRIDE, self.length)] = ANY_CUT
        cost[1:][self.sentence_end[ids]] = SENTENCE_CUT
        cost[ends] = cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        cuts = places[best_cuts(places, cost[places], self.length)].tolist()
        if last:  # what is left goes to windows of 2048, 1024, ... tokens, which need no padding
            while rest := len(ids) - cuts[-1]:
                cuts.append(cuts[-1] + min(self.length, 1 << (rest.bit_length() - 1)))
        cuts = np.array(cuts)
        edges = np.union1d(cuts, np.concatenate([[0], ends]))
        edges = edges[edges <= cuts[-1]]
        starts, sizes = edges[:-1], np.diff(edges)
        doc, window = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right") - 1
        begins = np.concatenate([[0], ends[:-1]]) - np.array(self.gone)
        data = pa.py_buffer(np.ascontiguousarray(ids[: cuts[-1]], "<u4"))
        columns = [
            pa.array([self.docs[i] for i in doc], self.schema.field(0).type),
            pa.array(starts - begins[doc]),
            pa.array(sizes),
            pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((edges * 4).astype("<i4")), data]),
            pa.array(np.array(self.total)[doc]),
            pa.array(window + self.sequence),
            pa.array(starts - cuts[window]),
        ]
        self.sequence += len(cuts) - 1
        i = int(np.searchsorted(ends, cuts[-1], "right"))
        self.docs, self.total, self.gone, self.ids = self.docs[i:], self.total[i:], self.gone[i:], self.ids[i:]
        if self.ids:
            taken = cuts[-1] - (ends[i - 1] if i else 0)
            self.ids[0], self.gone[0] = self.ids[0][taken:], self.gone[0] + taken
        self.waiting = len(ids) - cuts[-1]
        return pa.RecordBatch.from_arrays(columns, schema=self.schema)


def word_ids(tokenizer: Tokenizer) -> WordIds:
    """The ids that `tokenizer` gives to words.

    Most words are letters, maybe with a comma or full stop behind them. Where the tokenizer
    splits off that sign, ignores case and encodes letters by its merges alone, its merges are
    called directly, which takes a third of the time. All others go through the whole tokenizer.
    """
    whole = lambda word: tokenizer.encode(word, add_special_tokens=False).ids
    letters = "".join(map(chr, [*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]))
    pieces = [tokenizer.pre_tokenizer.pre_tokenize_str(x) if tokenizer.pre_tokenizer else [] for x in letters]
    if not all(len(p) == 1 for p in pieces):
        return WordIds(whole)
    table = {ord(x): p[0][0] for x, p in zip(letters, pieces, strict=True)}
    merged = lambda word: [token.id for token in tokenizer.model.tokenize(word.translate(table))]
    if [*merged("caf\u00e9s"), *whole("."), *merged("words"), *whole(",")] != whole("Caf\u00c9s.") + whole("WORDS,"):
        return WordIds(whole)
    match = re.compile("([a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)").fullmatch
    lower = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+").fullmatch

    def parts(word: str) -> tuple[str, ...]:
        found = match(word)
        return (found[1].lower(), found[2])[: 1 + bool(found[2])] if found else (word,)

    return WordIds(lambda word: merged(word) if lower(word) else whole(word), parts)


def pack(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut all documents into sequences of at most `length` tokens, a power of two.

    Reads doc_id and text; other columns are ignored. vocabulary: path of a tokenizers .json
    file. Returns one row for each piece of a document: doc_id, start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens (with the end token),
    sequence_id and offset (its place in the sequence). Sequences are padded to `length`,
    except those that hold a power of two. Null and empty texts are an end token only, and
    repeated rows are packed each. An empty table gives no rows. Every partition is packed by
    itself, as it is read, so nothing is shuffled and memory holds one block.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    out = pa.schema([("doc_id", arrow), *[(n, pa.int64()) for n in ("start", "length")], ("ids", pa.binary()), *[(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        tokenizer = Tokenizer.from_file(vocabulary)
        words, end = word_ids(tokenizer), np.array([end_id], "<u4")
        by_word = words["one two.\nthree"] == words.of(["one", "two.", "three"])
        sentence_end = np.zeros(max(tokenizer.get_vocab_size(), end_id + 1), bool)
        sentence_end[[i for piece, i in tokenizer.get_vocab().items() if piece.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        stream = _Stream(out, length, sentence_end, TaskContext.get().partitionId() << 32)
        for batch in small_batches(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = (text or "").replace("\n", " ").split(" ") if by_word else [text or ""]
                stream.add(doc, np.concatenate([np.frombuffer(words.of(own), "<u4"), end]))
            if stream.waiting >= BLOCK:
                yield stream.cut(last=False)
        if stream.waiting:
            yield stream.cut(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
