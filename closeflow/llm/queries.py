"""Corpus jobs with production parameters: functions of (spark, folder of tables)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeflow.llm import codes, counting, dedup, fertility, mixing, packing, pii, sharding, suffixes, toxicity, vectors, whitening
from closeflow.llm.matrices import finite
from closeflow.llm.words import tokenizer_path
from closeflow.sources import read_table

SHARDS = 8


def shard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents into 8 shards, so that a ninth would only take documents into itself."""
    fleet = sharding.even_fleet(SHARDS)
    return sharding.shard_documents(read_table(spark, sf_dir, "documents"), fleet, sharding.grown(fleet))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = mixing.mix(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    size = F.col("_mix.size")
    return mixed.select("doc_id", size, "_mix.source_size", "_mix.target", (size * F.col("_mix.copies")).alias("taken"), "source", "_mix.copies")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents of which a fifth is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    held_out = F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("_toxic").alias("score"), (F.col("_toxic") >= 0.5).cast("int").alias("predicted"))


def judge_fertility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, line and token measures of every document, and whether it is kept."""
    judged = fertility.quality_rules(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return counting.token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum for the ids of each piece."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    counts = [pii.count(F.col("_spans"), kind) for kind in base]
    proven = F.filter("_spans", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *counts, F.sha2(pii.listed(proven), 256).alias("base_sha256"), pii.listed(F.col("_spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the document of each group that stays."""
    return dedup.near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "kept")


def group_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98 within a label."""
    return vectors.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings as 16 codebook indexes each, with the error by row and by label."""
    rows = read_table(spark, sf_dir, "embeddings").where(finite(F.col("embedding")))
    rows = rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("steps"))
    books = codes.learn(rows, "steps", codes.first_codebooks(rows, "steps", "vec_id", parts=16))
    coded = rows.select("vec_id", "label", codes.encode(F.col("steps"), books).alias("coded")).select("vec_id", "label", "coded.*")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whiten_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings, a row each, with their share of the variance."""
    rows = read_table(spark, sf_dir, "embeddings").where(finite(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("steps"))
    learnt = whitening.fit(rows, "steps", most=32)
    n, sums = F.lit(learnt.rows).cast("long"), F.lit([int(s) for s in learnt.sums]).cast("array<long>")
    squares = F.zip_with("steps", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)
    white = rows.select("vec_id", deviation.alias("deviation"), whitening.whiten(F.col("steps"), learnt).alias("white"))
    white = white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    explained = F.lit(learnt.explained.tolist()).cast("array<double>")[F.col("at")]
    error = F.lit(whitening.identity_error(rows, "steps", learnt))
    return white.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", explained.alias("explained"), error.alias("identity_error"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document by a suffix tree, learnt without a seventh of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = suffixes.score(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
