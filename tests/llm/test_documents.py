"""Corpus operators over small documents, against plain versions of the same rules.

All texts, numbers and addresses are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closeflow.llm import counting, dedup, fertility, mixing, packing, pii, sharding, toxicity
from closeflow.llm.words import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
ODD = [(1, None), (2, ""), (None, "no id here"), (4, "same text twice"), (4, "same text twice"), (5, "x" * 20_000), (6, " \n\t ")]


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 0, "taken", "taken") for i, t in rows], SCHEMA)


@pytest.fixture
def odd(spark):
    return table(spark, ODD)


@pytest.fixture
def empty(spark):
    return table(spark, [])


def test_shards_take_weighted_shares_and_growth_moves_only_to_the_new_one(spark, odd, empty):
    docs = table(spark, [(i, "t") for i in range(4000)])
    fleet = [sharding.Shard(0, 0, 0, 1), sharding.Shard(0, 0, 1, 3), sharding.Shard(1, 1, 2, 4), sharding.Shard(1, 2, 3, 0)]
    got = sharding.shard_documents(docs, fleet, sharding.grown(fleet, 2)).toPandas()
    shares = got["shard"].value_counts(normalize=True)
    assert 3 not in shares and all(abs(shares[s] - w) < 0.04 for s, w in {0: 0.125, 1: 0.375, 2: 0.5}.items())
    assert set(got.loc[got["shard"] != got["grown_shard"], "grown_shard"]) == {4}
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    lighter = [fleet[0], fleet[1]._replace(weight=1), *fleet[2:]]
    again = sharding.shard_documents(docs, lighter, fleet).toPandas()
    moved = again[again["shard"] != again["grown_shard"]]
    assert len(moved) and not (moved["grown_shard"] == 2).any()  # the region that gains weight loses no document
    even = sharding.even_fleet(4)
    assert sharding.shard_documents(odd, even, even).count() == len(ODD)
    assert sharding.shard_documents(empty, even, even).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    docs = table(spark, [(i, words(5 + i % 40, i)) for i in range(900)])
    mixed = mixing.mix(docs).select("source", "_mix.*").toPandas()
    by = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first"})
    total = by["size"].sum()
    assert np.allclose(by["target"], [total * w / 8 for w in (5, 2, 1)])
    assert (abs(by["taken"] - by["target"]) <= 45).all() and mixed["copies"].max() <= 3
    assert mixing.mix(odd).count() == len(ODD) and mixing.mix(empty).count() == 0
    assert mixing.repeat(mixing.mix(docs)).columns == docs.columns


def test_near_copies_are_grouped_and_others_are_not(spark, odd, empty):
    base, passage = words(200, 1).split(), words(60, 2)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(20, 180, 20)]
    apart = [f"{words(60, 50 + i)} {passage} {words(60, 80 + i)}" for i in range(10)]
    texts = [" ".join(base), *near, " ".join(base), *apart]
    got = dedup.near_duplicates(table(spark, list(enumerate(texts)))).toPandas().set_index("doc_id").sort_index()
    assert set(got.loc[: len(near) + 1, "class_id"]) == {0} and got["kept"].sum() == 1 + len(apart)
    kept = dedup.without_near_duplicates(table(spark, list(enumerate(texts))))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(len(near) + 2, len(texts))]
    once = dedup.without_near_duplicates(odd)
    assert once.count() == 5 and once.columns == odd.columns  # null and "" are one text, repeated rows one document
    assert dedup.near_duplicates(empty).count() == 0


def test_groups_equal_those_of_all_pairs(spark):
    """Groups by exact similarity over all pairs, on texts made up with 0 to 12 changed words in 200."""
    draw, texts = random.Random(8), []
    for family in range(12):
        base = words(200, family).split()
        for copy in range(6):
            own = list(base)
            for place in draw.sample(range(200), draw.randrange(13)):
                own[place] = f"new{copy}x{place}"
            texts.append(" ".join(own))
    bags = [set(dedup.regions(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root[:], 2):
        if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert 12 < len(set(root)) < len(texts)
    assert {r.doc_id: r.class_id for r in dedup.near_duplicates(table(spark, list(enumerate(texts)))).collect()} == dict(enumerate(root))


def test_slices_of_a_long_text_give_its_signature(monkeypatch):
    own = dedup.regions(words(3000, 1))
    whole = dedup.signature(own, 192)
    monkeypatch.setattr(dedup, "AT_ONCE", 70)
    assert (dedup.signature(own, 192) == whole).all()


def test_signature_agrees_as_often_as_texts_are_similar():
    a, b = (dedup.regions(" ".join(f"w{i}" for i in range(k, k + 300))) for k in (0, 60))
    similar = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((dedup.signature(a, 2048) == dedup.signature(b, 2048)).mean() - similar) < 0.05


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_spans_equal_plain_patterns(spark):
    draw = random.Random(3)
    parts = ["ann@mail.example", "_b@c.d.e", "10.0.0.255", "10.0.0.256.7", "+1 (555) 010-0199", "+49", ". ", " ", "é😀", "a.b", "@", "1.2.3.4.5", "4111 1111 1111 1111"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(300)]
    found = pii.find_spans(table(spark, list(enumerate(texts)))).select("doc_id", pii.listed(F.col("_spans")).alias("spans")).collect()
    for row in found:
        own = [s for s in row.spans.split(",") if s.split(":")[0] in PLAIN]
        want = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, good)) in enumerate(PLAIN.items()) for m in re.finditer(p, texts[row.doc_id]) if good(m[0])]
        assert own == [w[2] for w in sorted(want)], texts[row.doc_id]


def test_checksums_and_context_decide(spark, odd, empty):
    text = "card 4111 1111 1111 1111 not 4111 1111 1111 1112, konto DE89 3704 0044 0532 0130 00, ssn 123-45-6789 but part 123-45-6789x"
    assert pii.mask(table(spark, [(1, text)])).first().text == "card <card> not 4111 1111 1111 1112, konto <iban>, ssn <number> but part 123-45-6789x"
    assert [r.text for r in pii.mask(odd).collect()] == [t for _, t in ODD]
    assert pii.mask(empty).count() == 0


def test_iban_ends_where_its_country_says(spark):
    # Well-known sample account numbers, not real ones.
    texts = {
        "IBAN DE89370400440532013000 BIC COBADEFFXXX": "IBAN <iban> BIC COBADEFFXXX",
        "IBAN DE89 3704 0044 0532 0130 00 2024 paid": "IBAN <iban> 2024 paid",
        "GB82 WEST 1234 5698 7654 32 DE89370400440532013000 é": "<iban> <iban> é",
        "é DE45 AB34 12 DE89 3704 0044 0532 0130 00 EUR": "é DE45 AB34 12 <iban> EUR",
        "DE88370400440532013000 BIC": "DE88370400440532013000 BIC",
    }
    got = pii.mask(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r.text for r in got] == list(texts.values())


def test_repetition_measures():
    text = "a b c d a b c\nx\nx\n\n"
    assert fertility.repeated_words(fertility.words_of(text)) == 6 and fertility.repeated_lines(text) == 1
    assert fertility.words_of("a\xa0b\x1cc d") == ["a\xa0b\x1cc", "d"]


def test_fertility_rejects_noise_only(spark, odd, empty):
    plain = [(i, " ".join(random.Random(i).choices("the of and house water people under great".split(), k=60)) + words(40, i)) for i in range(60)]
    noise = "".join(chr(0x13000 + i % 900) + " " for i in range(200))
    got = fertility.quality_rules(table(spark, [*plain, (99, noise)]), tokenizer_path("piece_bpe_32k.model")).toPandas().set_index("doc_id")
    assert not got["kept"][99] and got["byte_tokens"][99] and not got["byte_tokens"][:60].any()
    assert fertility.quality_rules(odd, tokenizer_path("piece_bpe_32k.model")).count() == len(ODD)
    assert fertility.quality_rules(empty, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_each_band_rejects_a_document(spark):
    prose = (
        "the of and house water people under great river because morning children between another with from they were about which "
        "time other many these some would make like into look more write number could than first been call down side made live where "
        "after back little only round year came show every good give most very"
    ).split()
    # Short to long texts, so that the entropy varies as it does in real ones.
    plain = [(i, " ".join(random.Random(i).choices(prose, k=60 + 40 * i))) for i in range(60)]
    draw = random.Random(1)
    # Made-up noise: random capitals and signs, letters that no vocabulary holds, and binary digits.
    keys = " ".join("".join(draw.choices("QXZJKVW#$%&*!?", k=9)) for _ in range(80))
    signs = " ".join("".join(chr(0x13000 + draw.randrange(900)) for _ in range(4)) for _ in range(80))
    bits = " ".join("".join(draw.choices("01", k=30)) for _ in range(80))
    got = fertility.quality_rules(table(spark, [*plain, (97, keys), (98, signs), (99, bits)]), tokenizer_path("piece_bpe_32k.model")).toPandas().set_index("doc_id")
    assert not got["base_failed"].any() and got["kept"][:60].all()
    assert got["short_tokens"][97] and got["byte_tokens"][98] and got["few_kinds"][99]


def test_few_documents_of_a_language_are_judged_by_their_script(spark):
    plain = [(i, words(100, i), "en") for i in range(60)]
    draw = random.Random(2)
    sentences = {
        "ko": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다 인간은 천부적으로 이성과 양심을 부여받았으며",
        "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है",
        "am": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው የተፈጥሮ ማስተዋልና ሕሊና ስላለው",
        "yo": "Gbogbo ènìyàn ni a bí ní òmìnira iyì àti ẹ̀tọ́ kọ̀ọ̀kan sì dọ́gba wọ́n ní ẹ̀bùn làákàyè àti ti ẹ̀rí-ọkàn",
    }
    small = [(100 + 10 * k + i, " ".join(draw.choices(text.split(), k=90)), lang) for k, (lang, text) in enumerate(sentences.items()) for i in range(3)]
    # Made-up noise among the Yoruba documents: letters that no vocabulary holds.
    noise = (999, " ".join(chr(0x13000 + draw.randrange(900)) for _ in range(90)), "yo")
    docs = spark.createDataFrame([*plain, *small, noise], "doc_id long, text string, lang string")
    got = fertility.quality_rules(docs, tokenizer_path("piece_bpe_32k.model")).toPandas().set_index("doc_id")
    assert not got["base_failed"].any()
    assert got.index[~got["kept"]].tolist() == [999] and got["byte_tokens"][999]


def test_one_more_document_changes_no_other_verdict(spark):
    mixed = [(i, words(60 + i, i) + (" q" * (i // 2)), "en") for i in range(52)]
    judged = []
    for n in range(49, 53):
        docs = spark.createDataFrame(mixed[:n], "doc_id long, text string, lang string")
        judged.append({r.doc_id: r.kept for r in fertility.quality_rules(docs, tokenizer_path("piece_bpe_32k.model")).collect() if r.doc_id < 49})
    assert all(j == judged[0] for j in judged)


def test_spliced_counts_equal_whole_counts(spark, odd, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    draw = random.Random(5)
    for letters in ("ab", "aaaaab ", "the ion", "漢字 ab\n", "▁ a  <s>", "é🙂 "):
        for n in (0, 1, 50, 900):
            text = "".join(draw.choice(letters) for _ in range(n))
            for chunk, overlap in ((40, 2), (300, 16)):
                assert counting.count_tokens(model, text, chunk, overlap) == len(model.encode(text))
    got = counting.token_counts(odd, tokenizer_path("piece_bpe_32k.model")).collect()
    assert sorted(r.n_tokens for r in got) == sorted(len(model.encode(t or "")) for _, t in ODD)
    assert counting.token_counts(empty, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_packing_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [". ".join(words(draw, i + draw) for draw in range(1, 2 + i % 12)) for i in range(80)]
    got = packing.pack(table(spark, list(enumerate(texts))).coalesce(1), path, length=256).toPandas()
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 2] and set(pieces["doc_tokens"]) == {len(ids)}
    sizes = got.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 256
    padded = sizes[(sizes & (sizes - 1)) != 0]
    assert (256 - padded).sum() < 0.06 * sizes.sum()
    assert packing.pack(odd, path)["doc_id", "start"].where("start = 0").count() == len(ODD)
    assert packing.pack(empty, path).count() == 0


def test_best_cuts_are_the_cheapest():
    draw = random.Random(9)
    for _ in range(50):
        places = np.cumsum([0, *[draw.randint(1, 6) for _ in range(12)]])
        costs = np.array([0, *[draw.randint(0, 5) for _ in range(12)]])
        total = {0: 0}
        for j in range(1, 13):
            total[j] = min(total[i] + 8 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 8)
        cuts = packing.best_cuts(places, costs, 8)
        cost = sum(8 - (places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:]))
        ends = [j for j in total if places[-1] - places[j] < 8]
        assert cost == min(total[j] for j in ends)


def test_toxicity_learns_terms_and_pairs(spark, odd, empty):
    rows = [(i, f"{words(30, i)} {'scoundrel' if i % 4 == 0 else 'neighbour'} {words(30, -i)}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i < 300], "doc_id long, toxic int")
    machine = toxicity.learn(table(spark, rows), labels)
    got = toxicity.score(table(spark, rows), machine).toPandas().set_index("doc_id")["_toxic"]
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.score(odd, machine).where("_toxic between 0 and 1").count() == len(ODD)
    assert toxicity.learn(empty, labels) is None and toxicity.score(odd, None).count() == len(ODD)


def test_toxicity_scores_equal_a_sum_over_pairs_and_learn_what_weights_cannot():
    both = np.array([[a, b] for a in (0, 1) for b in (0, 1)] * 50)
    either = toxicity.fit(*np.nonzero(both), both.sum(1) % 2, np.arange(2), steps=900)  # one of two terms, but not both
    assert (either.score(*np.nonzero(both[:4]), 4) >= 0.5).tolist() == [False, True, True, False]
    draw = np.random.default_rng(3)
    machine = toxicity.Machine(np.arange(6), draw.normal(size=6), draw.normal(size=(6, 4)), 0.3)
    present = draw.integers(0, 2, (20, 6))
    for got, row in zip(machine.score(*np.nonzero(present), 20), present, strict=True):
        own = np.flatnonzero(row)
        total = 0.3 + machine.weights[own].sum() + sum(machine.vectors[i] @ machine.vectors[j] for i in own for j in own if i < j)
        assert np.isclose(got, 1 / (1 + np.exp(-total)))


def test_a_rare_insult_is_found_among_many_clear_terms(spark):
    common = [f"vile{''.join(chr(97 + int(d)) for d in str(i))}" for i in range(1000)]
    rows = [(i, f"{words(20, i)} {' '.join(common) if i % 2 else 'fine'}") for i in range(300)]
    rows += [(i, f"{words(20, i)} {'magnificentscum' if i % 2 else 'magnificentview'}") for i in range(300, 420)]
    docs = table(spark, rows)
    machine = toxicity.learn(docs, spark.createDataFrame([(i, i % 2) for i, _ in rows if i < 400], "doc_id long, toxic int"))
    got = toxicity.score(docs.where("doc_id >= 400"), machine).select("doc_id", "_toxic").collect()
    assert len(machine.terms) > 1000 and all((r["_toxic"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in got)


def test_words_are_encoded_as_the_tokenizer_does():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    draw = random.Random(8)
    signs = "abcxyzABZéÉßÿÀ×÷µªº.,'!?-0123ıİſŁçñ中あ́‍"
    made = ["".join(draw.choices(signs, k=draw.randint(1, 7))) for _ in range(4000)]
    made += ["", ".", "don't", "we'll.", "word,", "WORD.", "word.,", "a..", "straße,", "İx", *words(300, 2).split()]
    known = packing.word_ids(tokenizer)
    for word in made:
        assert np.frombuffer(known[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [1, 64, 512])
def test_short_sequences_hold_all_tokens(spark, length):
    docs = table(spark, [(i, words(30 + 9 * i, i)) for i in range(12)])
    pieces = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), length).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= length
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()


def test_columns_with_the_names_used_inside_are_kept(odd):
    docs = odd.selectExpr("*", "doc_id as _key", "doc_id as _cell", "doc_id as _spans", "doc_id as _Key_")
    assert pii.mask(docs).columns == docs.columns and mixing.mix(docs).columns == [*docs.columns, "_mix"]
    assert pii.mask(docs).where("_spans <=> doc_id").count() == len(ODD) == mixing.mix(docs).where("_key <=> doc_id").count()


def test_targets_that_contradict_each_other_are_an_error(spark):
    cells = spark.createDataFrame([("a", "x", 10.0, 5.0, 5.0), ("b", "y", 10.0, 5.0, 9.0)], "source string, lang string, words double, by_source double, by_lang double")
    with pytest.raises(ValueError, match="contradict"):
        mixing.balance(cells, {"source": "by_source", "lang": "by_lang"}, rounds=3)
