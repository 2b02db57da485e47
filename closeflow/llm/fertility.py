"""Quality rules from tokeniser fertility.

A published vocabulary splits ordinary prose into few long tokens of many kinds. Text in a
broken encoding, keyboard noise, key material or endless repetition stands out: few
characters per token, many tokens for single bytes, or few kinds of token. What is usual
differs by language, so each language gets its own bands, from the quartiles of all its
documents. The fewer these are, the more its bands lean on fixed ones for the script it is written in.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeflow.llm.common import settled, spread
from closeflow.llm.words import WordIds, small_batches

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: White space that str.split() also splits at, though it belongs to words here.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "entropy")
#: The fixed bands of its script count as much for a language as so many of its documents.
SCRIPT_WEIGHT = 50
#: By measure, the part of the near quartile that a band always leaves room for.
ROOM = {"chars_per_token": 0.9, "byte_share": 0.95, "entropy": 0.9}
#: Fewest characters per token, largest byte share and least entropy of prose by script, wide
#: enough for languages whose letters a vocabulary holds one by one or partly (Yoruba, Urdu, Korean).
_LETTERWISE = (0.4, 0.5, 0.2)
LIMITS = {
    "LATIN": (0.6, 0.35, 0.3),
    "CYRILLIC": (0.6, 0.35, 0.25),
    "CJK": (0.4, 0.75, 0.2),
    **dict.fromkeys(("GREEK", "HEBREW", "ARABIC", "DEVANAGARI", "BENGALI", "TAMIL", "THAI", "HANGUL", "GEORGIAN", "ARMENIAN"), _LETTERWISE),
}
#: Of other scripts a vocabulary may hold no letter, so all their tokens may be bytes.
OTHER_LIMITS = (0.2, 1.0, 0.15)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text) if _OTHER_SPACE.search(text) else text.split()


def repeated_words(words: list[str]) -> int:
    """Words in 3-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero([times[w] > 1 for w in windows])
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


@cache
def script_of(letter: str) -> str | None:
    """Script of a letter, by its Unicode name; Japanese and Chinese count as one. Null for other characters."""
    script = unicodedata.name(letter, "").partition(" ")[0] if letter.isalpha() else ""
    return "CJK" if script in ("HIRAGANA", "KATAKANA") else script or None


def main_script(text: str) -> str | None:
    """The script of most letters of a text; null without letters."""
    letters = Counter()
    for char, times in Counter(text).items():
        letters[script_of(char)] += times
    del letters[None]
    return max(letters, key=lambda script: (letters[script], script), default=None)


def token_measures(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of tokens for single bytes, and entropy of the tokens as a
    part of the most that so many tokens can have."""
    n = len(ids)
    if n < 2:
        return float(chars), float(is_byte[ids].mean()) if n else 0.0, 1.0
    share = np.unique(ids, return_counts=True)[1] / n
    return chars / n, float(is_byte[ids].mean()), float(-(share * np.log(share)).sum() / np.log(min(n, len(is_byte))))


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Word, line and token measures of every document, and the script of most of its letters.

    Reads doc_id, text and lang; other columns are ignored. vocabulary: path of a
    sentencepiece .model file with byte fallback. Null texts count as empty. Repeated rows
    are measured each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = f"doc_id {kind}, lang string, {', '.join(f'{c} long' for c in longs)}, {', '.join(f'{c} double' for c in MEASURES)}, script string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        known = WordIds(model.encode)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        for batch in small_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            words = [words_of(t) for t in texts]
            rows = []
            for text, own, ids in zip(texts, words, map(known.of, words), strict=True):
                chars = sum(map(len, own))
                counts = (len(own), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(own))
                rows.append((*counts, *token_measures(np.frombuffer(ids, "<u4"), chars, is_byte)))
            columns = [pa.array(c, pa.int64() if i < len(longs) else pa.float64()) for i, c in enumerate(zip(*rows, strict=True))]
            scripts = pa.array(map(main_script, texts), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *columns, scripts], names=["doc_id", "lang", *longs, *MEASURES, "script"])

    return docs.select("doc_id", "text", "lang").mapInArrow(run, schema)


def quality_rules(docs: DataFrame, vocabulary: str, width: float = 3.0) -> DataFrame:
    """Judge every document by its repetition and by the token bands of its language.

    Returns the measures of `measure` with base_failed (under 50 words, or over half of the
    words in repeated 3-word windows), the three band verdicts and kept. Only long words per
    token are fine, so are few byte tokens and high entropy: each band has the one side that
    noise lies on. It reaches `width` times the distance between the quartiles beyond the near
    one, and at least as far as ROOM says. Distances are ratios, of the share of tokens that are
    not bytes for the byte share, so no limit leaves the range of its measure. Each limit is the
    mean of this one, weighted by the language's documents that pass the base rules, and of the
    one in LIMITS for the script that most of these are written in, weighted by SCRIPT_WEIGHT.
    So no single document changes the verdicts on others by much. A null language is a language of its own. An empty table gives
    no rows.
    """
    measured = settled(measure(docs, vocabulary))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(f"_{c}") for c in MEASURES]
    usual = measured.where(~failed).groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(F.count("*").alias("_n"), F.mode("script", True).alias("_script"), *quartiles)

    def limit(measure: str) -> Column:
        near, far = F.col(f"_{measure}")[0], F.col(f"_{measure}")[1]
        if measure == "byte_share":
            near, far = 1 - far, 1 - near
        own = near * F.least(F.pow(F.try_divide(near, far), F.lit(width)), F.lit(ROOM[measure]))
        place = MEASURES.index(measure)
        fixed = F.coalesce(*[F.when(F.col("_script") == script, limits[place]) for script, limits in LIMITS.items()], F.lit(OTHER_LIMITS[place]))
        own = 1 - own if measure == "byte_share" else own
        return ((own * F.col("_n") + fixed * SCRIPT_WEIGHT) / (F.col("_n") + SCRIPT_WEIGHT)).alias(f"_{measure}")

    judged = measured.drop("script").join(spread(usual.select("_lang", *map(limit, MEASURES))), F.coalesce("lang", F.lit("")) == F.col("_lang"), "left")
    outside = {
        "short_tokens": F.col("chars_per_token") < F.col("_chars_per_token"),
        "byte_tokens": F.col("byte_share") > F.col("_byte_share"),
        "few_kinds": F.col("entropy") < F.col("_entropy"),
    }
    judged = judged.withColumns({name: F.coalesce(verdict, F.lit(False)) for name, verdict in outside.items()}).drop("_lang", *[f"_{c}" for c in MEASURES])
    return judged.withColumn("kept", ~(F.col("base_failed") | F.col("short_tokens") | F.col("byte_tokens") | F.col("few_kinds")))
