"""Language-model scores of documents by a probabilistic suffix tree over words.

A text is a sequence of words, closed by an end. A state of the tree is a context: the last
words before the next one. A context is only looked at where it was seen often enough, and it
becomes a state if a divergence test finds that its next words differ from those of the
shorter context by more than chance and the size of its distribution explain. Each word is
scored by the longest state that its history ends with. A state's distribution is smoothed by
that of the next shorter state, down to the word frequencies of the corpus, so it always adds
up to one. Rare words share one symbol in the tree and divide its probability by frequency.

Documents lie in blocks. A block numbers its distinct words and asks for their counts in the
whole corpus. Questions are dealt by a hash, many packed into one row, and each is answered
where all blocks ask it. The same is done for what follows the few contexts that are too
frequent for one group; these contexts grow by one word in every round. Every other context
lies whole in one group: blocks deal out their tokens by the first context before them that
is not too frequent, and a group grows the tree below its contexts and scores their tokens.
So each token is shuffled once, however deep the tree is, and the tree stays spread over the
cluster.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from closeflow.llm.common import Steps

#: Keys of the end of a text and of all rare words.
END, RARE = 0, 1
#: Rows of packed questions.
QUESTIONS = "bucket long, keys binary, values binary"
#: Tokens are dealt out in so many steps, so only a part of them is on its way at once.
SHARES = 2


class Rules(NamedTuple):
    """What the tree keeps.

    depth: words of the longest context. seen: how often a context, or a word in one, must
    occur in training. strength: a state's own words count as much as the shorter state's
    distribution after so many occurrences. block: tokens of a block; a longer document is one
    of its own. Contexts seen half as often are too frequent for one group. The block changes
    speed and memory, never a score.
    """

    depth: int = 3
    seen: int = 10
    strength: float = 10
    block: int = 1_000_000

    @property
    def frequent(self) -> int:
        """How often a context must occur to be too frequent for one group."""
        return max(self.seen, self.block // 2)


class Corpus(NamedTuple):
    """Training tokens, and the parts that a whole probability is divided into.

    Each word has as many parts as training tokens and one more, and unknown words have one.
    rare: the parts of all rare words together. Chances are counted in parts.
    """

    tokens: int
    parts: int
    rare: int


def _pack(x: np.ndarray, zstd: ZstdCompressor | None = None) -> bytes:
    """An array, compressed by byte planes."""
    return (zstd or ZstdCompressor()).compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes())


def _unpack(data: bytes, kind: str, zstd: ZstdDecompressor | None = None) -> np.ndarray:
    planes = np.frombuffer((zstd or ZstdDecompressor()).decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _freeze(arrays: dict[str, np.ndarray]) -> bytes:
    zstd = ZstdCompressor()
    return pickle.dumps({name: (x.dtype.str, _pack(x, zstd)) for name, x in arrays.items()})


def _thaw(data: bytes) -> dict[str, np.ndarray]:
    zstd = ZstdDecompressor()
    return {name: _unpack(x, kind, zstd) for name, (kind, x) in pickle.loads(data).items()}


def _numbered(docs: DataFrame, learn: Column, most: int, steps: Steps) -> DataFrame:
    """Documents in blocks, with the words of their texts numbered in each."""
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), learn.alias("learn"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts = count(TaskContext.get().partitionId() << 32), []

        def block() -> pa.RecordBatch:
            sizes, words = np.array([len(t) for t in texts]), np.concatenate(texts)
            seen = np.bincount(words[np.repeat(learnt, sizes)], minlength=len(ids)).astype(float)
            keys = np.array([END, *map(xxh3_64_intdigest, list(ids)[1:])], np.uint64).view(np.int64)
            state = {"sizes": sizes, "learnt": np.array(learnt), "words": words}
            return pa.record_batch({"block": [next(number)], "docs": pa.array([found], pa.list_(kind)), "state": [_freeze(state)], "keys": [_pack(keys)], "seen": [_pack(seen)], "distinct": [len(keys)]})

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["learn"].to_pylist(), strict=True):
                words = text.as_py().lower().split()
                if texts and size + len(words) >= most:
                    yield block()
                    texts = []
                if not texts:
                    ids, found, learnt, size = defaultdict(count().__next__), [], [], 0
                    ids[None]  # the end of a text has number 0
                texts.append(np.append(np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)), np.uint32(0)))
                found.append(doc)
                learnt.append(bool(own))
                size += len(words) + 1
        if texts:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return steps.written(rows.mapInArrow(cut, f"block long, docs array<{kind}>, state binary, keys binary, seen binary, distinct long"))


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of keys in the order in which they are asked and answered. A bucket is a range of keys."""
    return np.argsort(keys.view(np.uint64), kind="stable")


def _questions(keys: np.ndarray, values: np.ndarray, buckets: int) -> list[dict]:
    """Rows that ask for the sums of `values` by key over all blocks, one for each bucket.

    Keys come in order, and only the steps between them are kept, which are shorter.
    """
    of = ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
    return [{"bucket": int(of[i]), "keys": _pack(np.diff(keys[i:j], prepend=0)), "values": _pack(values[i:j])} for i, j in zip(edges[:-1], edges[1:], strict=True)]


def _answered(asked: DataFrame, rules: Rules, buckets: int, steps: Steps) -> DataFrame:
    """The sum of each key over all blocks, for each row of questions, and whether it is the first to ask it.

    ids number the keys seen often enough from 1, frequent ones first; others have 0.
    tokens, distinct, often and frequent sum up a bucket, in one of its rows.
    """

    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(x, "<i8")) for x in rows["keys"].to_pylist()]
        index, names = pd.factorize(np.concatenate(keys))
        sums = np.bincount(index, np.concatenate([_unpack(x, "<f8") for x in rows["values"].to_pylist()]), len(names))
        asks, first = np.arange(len(index))[::-1], np.empty(len(names), np.int64)
        first[index[::-1]] = asks
        is_first = np.zeros(len(index), bool)
        is_first[first] = True
        often = np.flatnonzero(sums >= rules.seen)
        ids = np.zeros(len(names), np.uint32)
        ids[often[np.argsort(-sums[often], kind="stable")]] = np.arange(len(often)) * buckets + rows["bucket"][0].as_py() + 1
        ends = np.cumsum([len(k) for k in keys])[:-1]
        once = np.zeros((4, len(keys)), np.int64)
        once[:, 0] = sums.sum(), (sums > 0).sum(), (sums[often] + 1).sum(), sums[sums >= rules.frequent].sum()
        packed = {"sums": [_pack(x) for x in np.split(sums[index], ends)], "first": [_pack(x) for x in np.split(is_first, ends)], "ids": [_pack(x) for x in np.split(ids[index], ends)]}
        return pa.table({c: rows[c] for c in ("block", "bucket")} | packed | dict(zip(("tokens", "distinct", "often", "frequent"), once, strict=True)))

    return steps.written(asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, sums binary, first binary, ids binary, tokens long, distinct long, often long, frequent long"))


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key for each context followed by a word."""
    x = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def _by_frequency(state: dict, keys: np.ndarray, totals: np.ndarray, ids: np.ndarray, corpus: Corpus, rules: Rules) -> tuple[dict, dict]:
    """A block's state once the words' counts are known, with symbols instead of words, and what is known of each document."""
    often = totals >= rules.seen
    alone = np.log10((totals + 1) / corpus.parts)
    starts = np.cumsum(state["sizes"]) - state["sizes"]
    of_docs = lambda x: np.add.reduceat(x[state["words"]], starts)
    symbol = np.where(often, np.cumsum(often) - 1, often.sum()).astype(np.uint32)
    about = {
        "learnt": state["learnt"], "n_tokens": state["sizes"], "n_known": of_docs((totals > 0).astype(np.int64)), "base_score": of_docs(alone),
        "share": of_docs(np.where(often, 0, alone - np.log10(corpus.rare / corpus.parts))),  # of a rare word in the probability of all
    }
    return {
        "sizes": state["sizes"], "learnt": state["learnt"],
        "symbols": symbol[np.append(np.uint32(0), state["words"])],  # the first text follows an end, too
        "names": np.append(keys[often], RARE), "ids": np.append(ids[often], np.uint32(0)), "chances": np.append(totals[often] + 1, corpus.rare),
    }, about


def _grow(state: dict, evidence: dict[int, float], corpus: Corpus, rules: Rules, buckets: int) -> tuple[np.ndarray, np.ndarray, list[dict], list[dict]]:
    """What the contexts that are too frequent for one group tell of each token, and what to ask to know more.

    Returns each token's chance, the words of the longest such context before it, questions, and
    what the block adds to the evidence that contexts are states. In a block's state, sums-d and
    first-d are the counts of words after contexts of d words. evidence: of contexts by key, over
    all blocks. These contexts are few, as each takes up half a block of tokens or more.
    """
    symbols, names, totals = state["symbols"].astype(np.int64), state["names"], state["chances"] - 1
    learnt = np.append(False, np.repeat(state["learnt"], state["sizes"]))
    chance, length = state["chances"][symbols], np.zeros(len(symbols), np.uint8)
    rare, keys = len(names) - 1, names[:-1]
    contexts, gains = np.where((symbols < rare) & (totals[symbols] >= rules.frequent), symbols, -1), []
    for depth in range(1, rules.depth + 1):
        places = np.flatnonzero(contexts[:-1] >= 0) + 1
        if not len(places):
            break
        index, pairs = pd.factorize(contexts[places - 1] * len(names) + symbols[places])
        joined = _joined(keys[pairs // len(names)], names[pairs % len(names)])
        order = _order(joined)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        index, pairs, joined = rank[index], pairs[order], joined[order]
        before, after = pairs // len(names), pairs % len(names)
        seen = np.bincount(index, learnt[places], len(pairs))
        if f"sums-{depth}" not in state:
            return chance, length, _questions(joined, seen, buckets), gains
        followed, used = state[f"sums-{depth}"], np.unique(before)
        length[places] = depth
        if int(keys[used[0]]) in evidence:
            is_state = np.zeros(len(keys), bool)
            is_state[used] = np.array([evidence[int(k)] for k in keys[used]]) > totals[used] * np.log(totals[used])
            smoothed = (followed[index] * corpus.parts + rules.strength * chance[places]) / (totals[before[index]] + rules.strength)
            chance[places] = np.where(is_state[before[index]], smoothed, chance[places])
        else:  # a state must gain more likelihood than its distribution costs to tell
            shorter = np.empty(len(pairs))
            shorter[index] = chance[places] / corpus.parts
            gain = seen * np.log(np.maximum(followed, 1) / shorter) - np.where(state[f"first-{depth}"] & (followed > 0), np.log(totals[before]) / 2, 0)
            gains = [{"context": int(k), "gain": x} for k, x in zip(keys[used], np.bincount(before, gain, len(keys))[used], strict=True)]
        grows = (followed >= rules.frequent) & (after < rare) & (names[after] != END)  # no context reaches over an end or a rare word
        contexts = np.full(len(symbols), -1)
        contexts[places] = np.where(grows[index], index, -1)
        keys, totals = joined, followed
    return chance, length, [], gains


def _dealt(block: int, state: dict, evidence: dict[int, float], corpus: Corpus, rules: Rules, groups: int, share: int) -> Iterator[dict]:
    """A share of a block's tokens for the groups of their contexts.

    The first share also has the scores of documents by tokens without a further context.
    past-k is the word k words before a token, or 0 where no context reaches so far.
    """
    chance, length, *_ = _grow(state, evidence, corpus, rules, 1)
    ids, chance, length = state["ids"][state["symbols"]], chance[1:], length[1:]
    end = state["ids"][0] if state["names"][0] == END else 0
    reaches, past = np.ones(len(chance), bool), []
    for back in range(rules.depth):
        word = np.append(np.zeros(back, np.uint32), ids[: len(ids) - 1 - back])[: len(chance)]
        past.append(np.where(reaches, word, np.uint32(0)))
        reaches &= (word > 0) & (word != end)
    group, more = past[0].astype(np.int64), past[0] > 0
    for back in range(1, rules.depth + 1):
        longer = length >= back
        if longer.any():
            word = past[back] if back < rules.depth else np.zeros_like(past[0])
            more &= ~longer | (word > 0)
            group = np.where(longer, _joined(group, word.astype(np.int64)) >> 1 & (1 << 62) - 1, group)
    docs = np.repeat(np.arange(len(state["sizes"]), dtype=np.uint32), state["sizes"])
    if share == 0:
        done = np.bincount(docs[~more], np.log10(chance[~more] / corpus.parts), len(state["sizes"]))
        yield {"bucket": block % groups, "block": block, "tokens": None, "scores": _pack(done)}
    group %= groups
    places = np.flatnonzero(more & (group % SHARES == share))
    group, word = group[places], ids[1:][places]
    order = np.argsort(group << 32 | word)
    group, places = group[order], places[order]
    docs = docs * np.uint32(2) + state["learnt"][docs]
    columns = {"word": word[order], "chance": chance[places], "docs": docs[places], "length": length[places]} | {f"past-{k + 1}": x[places] for k, x in enumerate(past)}
    columns["past-1"], columns["rest"] = np.divmod(columns["past-1"], np.uint32(groups))  # the rest is the same for most tokens of a group
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for i, j in zip(edges[:-1], edges[1:], strict=True):
        own = {name: x[i:j] for name, x in columns.items()}
        own["word"] = np.diff(own["word"], prepend=np.uint32(0))
        yield {"bucket": int(group[i]), "block": block, "tokens": _freeze(own), "scores": None}


def _scored(tokens: dict[str, np.ndarray], corpus: Corpus, rules: Rules) -> np.ndarray:
    """The log10 probability of each token of a group by the longest state before it."""
    chance, learnt, word = tokens["chance"], tokens["docs"] % 2, tokens["word"].astype(np.int64)
    places, context = np.arange(len(chance)), np.zeros(len(chance), np.int64)
    for depth in range(1, rules.depth + 1):
        reaches = tokens[f"past-{depth}"][places] > 0
        places = places[reaches]
        context, names = pd.factorize(context[reaches] << 32 | tokens[f"past-{depth}"][places])
        totals = np.bincount(context, learnt[places], len(names))
        whole = tokens["length"][places] < depth  # blocks have used the shorter ones
        kept = ~whole | (totals[context] >= rules.seen)
        places, context, whole = places[kept], context[kept], whole[kept]
        if not whole.any():
            continue
        index, pairs = pd.factorize(context << 32 | word[places])
        before, followed, shorter = pairs >> 32, np.bincount(index, learnt[places], len(pairs)), np.empty(len(pairs))
        shorter[index] = chance[places] / corpus.parts
        # a state must gain more likelihood than its distribution costs to tell
        own = np.maximum(totals, 1)[before]
        gain = np.where(followed > 0, followed * np.log(np.maximum(followed, 1) / own / shorter) - np.log(own) / 2, 0)
        is_state = whole & (np.bincount(before, gain, len(names)) > 0)[context]
        del pairs, before, shorter, own, gain
        index, at, context_at = index[is_state], places[is_state], context[is_state]
        chance[at] = (followed[index] * corpus.parts + rules.strength * chance[at]) / (totals[context_at] + rules.strength)
    return np.log10(chance / corpus.parts)


def _answers(found: pa.Table) -> dict[str, np.ndarray] | None:
    """Sums, first askers and ids for a block's questions, in the order in which they were asked."""
    rows = sorted(found.select(["bucket", "sums", "first", "ids"]).to_pylist(), key=lambda r: r["bucket"])
    return {name: np.concatenate([_unpack(r[name], x) for r in rows]) for name, x in (("sums", "<f8"), ("first", "|b1"), ("ids", "<u4"))} if rows else None


def score(docs: DataFrame, learn: Column, rules: Rules = Rules()) -> DataFrame:
    """Score all documents by a suffix tree that learns from those where `learn` is true.

    Reads doc_id and text. Returns for each row: doc_id, learnt, n_tokens (words and the end),
    n_known (tokens seen in training), train_tokens, base_score (log10 probability by word
    frequencies, one count added to each and one for unknown words) and score (log10
    probability by the tree). Only A to Z are lower-cased. Null, empty and blank texts are an end alone.
    Repeated rows count and are scored each. An empty table gives no rows.
    """
    steps = Steps(docs.sparkSession)
    blocks = _numbered(docs, learn, rules.block, steps)
    groups, distinct = blocks.agg(F.count("*"), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    buckets = distinct // rules.block + 1

    def first_questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, seen = _unpack(row["keys"], "<i8"), _unpack(row["seen"], "<f8")
                order = _order(keys)
                yield pa.RecordBatch.from_pylist([{"block": row["block"]} | q for q in _questions(keys[order], seen[order], buckets)])

    answers = _answered(blocks.select("block", "keys", "seen").mapInArrow(first_questions, f"block long, {QUESTIONS}"), rules, buckets, steps)
    tokens, distinct, often, frequent = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "often", "frequent")]).first()
    corpus = Corpus(tokens, tokens + distinct + 1, tokens + distinct + 1 - often)

    def ask(depth: int, evidence: dict[int, float]):
        def step(block: pa.Table, found: pa.Table) -> pa.Table:
            state, about, counts = _thaw(block["state"][0].as_py()), block["about"][0].as_py(), _answers(found)
            if depth == 0:
                keys = _unpack(about, "<i8")
                order = _order(keys)
                totals, ids = np.empty(len(keys)), np.empty(len(keys), np.uint32)
                totals[order], ids[order] = counts["sums"], counts["ids"]
                state, about = _by_frequency(state, keys, totals, ids, corpus, rules)
                about = _freeze(about)
            elif counts:
                state[f"sums-{depth}"], state[f"first-{depth}"] = counts["sums"], counts["first"]
            *_, asked, gains = _grow(state, evidence, corpus, rules, later)
            asked = pa.array([asked], pa.list_(pa.struct({"bucket": pa.int64(), "keys": pa.binary(), "values": pa.binary()})))
            gains = pa.array([gains], pa.list_(pa.struct({"context": pa.int64(), "gain": pa.float64()})))
            return pa.table({"block": block["block"], "docs": block["docs"], "about": [about], "state": [_freeze(state)], "asked": asked, "gains": gains})

        return step

    def deal(share: int, evidence: dict[int, float]):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "tokens": pa.binary(), "scores": pa.binary()})
            for batch in batches:
                for block, state in zip(batch["block"].to_pylist(), batch["state"], strict=True):
                    for row in _dealt(block, _thaw(state.as_py()), evidence, corpus, rules, groups, share):
                        yield pa.RecordBatch.from_pylist([row], schema)

        return step

    def grouped(rows: pa.Table) -> pa.Table:
        done = rows.filter(rows["tokens"].is_null())
        found = [{"block": r["block"], "docs": _pack(np.arange(len(_unpack(r["scores"], "<f8")), dtype=np.uint32)), "scores": r["scores"]} for r in done.to_pylist()]
        rows = rows.filter(rows["tokens"].is_valid())
        if rows.num_rows:
            parts = [_thaw(x.as_py()) for x in rows["tokens"].combine_chunks()]
            for x in parts:
                x["word"], x["past-1"] = np.cumsum(x["word"], dtype=np.uint32), x["past-1"] * np.uint32(groups) + x.pop("rest")
            sizes = [len(x["word"]) for x in parts]
            tokens = {name: np.concatenate([x.pop(name) for x in parts]) for name in list(parts[0])}
            chances, of_docs = _scored(tokens, corpus, rules), tokens["docs"] >> 1
            del tokens
            index, names = pd.factorize(np.repeat(np.arange(len(sizes)), sizes) << 32 | of_docs, sort=True)
            scores = np.bincount(index, chances, len(names))
            edges = np.searchsorted(names, np.arange(len(sizes) + 1) << 32)
            found += [{"block": block, "docs": _pack(names[i:j].astype(np.uint32)), "scores": _pack(scores[i:j])} for block, i, j in zip(rows["block"].to_pylist(), edges[:-1], edges[1:], strict=True)]
        return pa.Table.from_pylist(found, pa.schema({"block": pa.int64(), "docs": pa.binary(), "scores": pa.binary()}))

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        about = _thaw(block["about"][0].as_py())
        own = about.pop("share").copy()
        for r in found.to_pylist():
            own[_unpack(r["docs"], "<u4")] += _unpack(r["scores"], "<f8")
        return pa.table({"doc_id": block["docs"].combine_chunks().flatten()} | about | {"score": own})

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = blocks.withColumnRenamed("keys", "about")
    later = groups * frequent // max(1, tokens) + 1  # as many buckets as there are blocks of tokens after frequent words
    evidence = {}
    for depth in range(rules.depth + 1):
        together = blocks.select("block", "docs", "about", "state").groupBy("block").cogroup(answers.drop("tokens", "distinct", "often", "frequent").groupBy("block"))
        blocks = steps.written(together.applyInArrow(ask(depth, evidence), f"block long, docs array<{kind}>, about binary, state binary, asked array<struct<{QUESTIONS.replace(' ', ':').replace(',:', ',')}>>, gains array<struct<context:long,gain:double>>"))
        found = blocks.select(F.inline("gains")).groupBy("context").agg(F.sum("gain").alias("gain")).collect()
        evidence = evidence | {r["context"]: r["gain"] for r in found}
        answers = _answered(blocks.select("block", F.inline("asked")), rules, later, steps)
        steps.keep_last(2)
        if answers.isEmpty():
            break
    dealt = [blocks.select("block", "state").mapInArrow(deal(share, evidence), "bucket long, block long, tokens binary, scores binary") for share in range(SHARES)]
    scores = reduce(DataFrame.union, [steps.written(x.groupBy("bucket").applyInArrow(grouped, "block long, docs binary, scores binary")) for x in dealt])
    scored = blocks.select("block", "docs", "about").groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(finish, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))
