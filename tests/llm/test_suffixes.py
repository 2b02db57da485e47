"""The suffix tree's scores against a plain version. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter
from math import log, log10

import pytest
from pyspark.sql import functions as F

from closeflow.llm import suffixes
from closeflow.llm.suffixes import Rules, score

SCHEMA = "doc_id long, text string, learn boolean, learnt string"


def plain(texts, learn, rules):
    """Base and tree score of each text, from counts in dictionaries."""
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    count = Counter(w for t, own in zip(tokens, learn, strict=True) if own for w in t)
    total = sum(count.values()) + len(count) + 1
    often = {w for w, n in count.items() if n >= rules.seen}
    base = lambda w: (count[w] + 1) / total
    rare = 1 - sum(base(w) for w in often)
    symbol = lambda w: w if w in often else "RARE "
    follow = {}
    for t, own in zip(tokens, learn, strict=True):
        past = [None, *map(symbol, t)]
        for i in range(1, len(past)):
            for k in range(1, rules.depth + 1):
                context = tuple(past[max(0, i - k) : i])
                if len(context) == k and "RARE " not in context and own:
                    follow.setdefault(context, Counter())[past[i]] += 1
    seen = {c: sum(n.values()) for c, n in follow.items()}
    states = {}

    def chance(context, s):
        while context and context not in states:
            context = context[1:]
        if not context:
            return base(s) if s in often else rare
        return (follow[context][s] + rules.strength * chance(context[1:], s)) / (seen[context] + rules.strength)

    for context in sorted(follow, key=len):
        n = seen[context]
        if n >= rules.seen:
            gain = sum(c * log(c / n / chance(context[1:], s)) for s, c in follow[context].items())
            if gain > len(follow[context]) * log(n) / 2:
                states[context] = True
    out = []
    for t in tokens:
        past = [None, *map(symbol, t)]
        own = sum(log10(chance(tuple(past[max(0, i - rules.depth) : i]), past[i]) * (1 if past[i] != "RARE " else base(t[i - 1]) / rare)) for i in range(1, len(past)))
        out.append((len(t), sum(count[w] > 0 for w in t), sum(log10(base(w)) for w in t), own))
    return out, sum(count.values()), states


@pytest.mark.parametrize("block", [20, 60, 10**6])
def test_scores_equal_plain_ones(spark, block):
    draw = random.Random(4)
    follows = {w: draw.choices("abcdefgh", k=3) for w in "abcdefgh"}  # words follow each other by habit

    def text(n):
        words = [draw.choice("abcdefgh")]
        for _ in range(n):
            words.append(draw.choice(follows.get(words[-1], 'h')) if draw.random() < 0.9 else draw.choice("abcdefghABÄ") + draw.choice(["", "x", "yz"]))
        return " ".join(words)

    texts = [text(draw.randint(0, 60)) for _ in range(90)] + [None, "", " \n\t", "a b c", "a b c", "never\x1cseen\xa0words"]
    learn = [draw.random() < 0.8 for _ in texts]
    rules = Rules(depth=3, seen=12, strength=5, block=block)
    want, trained, states = plain(texts, learn, rules)
    assert {1, 2} <= {len(s) for s in states}
    docs = spark.createDataFrame([(i, t, own, "taken") for i, (t, own) in enumerate(zip(texts, learn, strict=True))], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in score(docs, F.col("learn"), rules).collect()}
    for i, (n, known, base, own) in enumerate(want):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learnt) == (n, known, trained, learn[i])
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(own)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "x y", False, ""), (1, None, False, ""), (1, None, False, "")], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in score(rows, F.col("learn")).collect()) == [(0, 3, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0)]
    assert score(rows.limit(0), F.col("learn")).count() == 0


def test_words_of_middling_frequency_have_states(spark):
    # made-up texts: each word is seen 40 times and always follows the same word
    texts = [f"a{i % 30} b{i % 30} c{i % 30}" for i in range(1200)]
    docs = spark.createDataFrame([(i, t, True, "") for i, t in enumerate(texts)], SCHEMA)
    assert all(r.score > 0.6 * r.base_score for r in score(docs, F.col("learn")).collect())


def test_deeper_trees_write_no_more(spark, monkeypatch):
    written = []

    class Measured(suffixes.Steps):
        def written(self, df):
            table = super().written(df)
            written.append(sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles()))
            return table

    monkeypatch.setattr(suffixes, "Steps", Measured)
    draw = random.Random(2)  # made-up texts: pairs of words come often, longer runs of words hardly ever again
    docs = spark.createDataFrame([(i, " ".join(draw.choices([f"w{k}" for k in range(50)], k=200)), True, "") for i in range(300)], SCHEMA).coalesce(1)
    size = {}
    for depth in (1, 3):
        written.clear()
        assert score(docs, F.col("learn"), Rules(depth=depth)).count() == 300
        size[depth] = sum(written)
    assert size[3] < 1.2 * size[1]
