"""The corpus operators applied to the stored tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    bpe, manifest, mixing, near_texts, near_vectors, packing, quality, repeats, rules, surrogates, toxicity, whitening,
)
from portolan.llm.columns import held_out, lower_ascii, stored
from portolan.sources.tables import read_source


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded bytes of every document."""
    return bpe.round_trip(read_source(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_predictions(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document."""
    return rules.rule_verdicts(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_predictions(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed training sequences."""
    return packing.pack_documents(read_source(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.repeat_digests(read_source(spark, source_dir, "documents"))


def surrogate_key() -> str:
    """The secret for surrogates, from SURROGATE_KEY; without it surrogates are only as private as this default."""
    return os.environ.get("SURROGATE_KEY", "portolan")


def documents_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return surrogates.replace_entities(read_source(spark, source_dir, "documents"), surrogate_key())


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors.group_near_vectors(read_source(spark, source_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_texts.group_near_texts(read_source(spark, source_dir, "documents"), shingle_words=2).drop("_text")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof for every document; a fifth of them are checked with their text in lower case, which has to show."""
    docs = read_source(spark, source_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(held_out(F.col("doc_id"), 5, 0), manifest.digest(*rest, lower_ascii(F.col("text"))))
    return manifest.manifest(docs.select(
        "doc_id", "source", manifest.digest(*rest, F.col("text")).alias("leaf"), tampered.alias("claimed")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding on a grid of 1/64, and each vector's squared distance from the mean.

    ``deviation`` is the squared distance times the squared number of vectors, a
    whole number; NULL where it exceeds 64 bits.
    """
    on_grid = F.transform("x", lambda c: F.floor(c * 64).cast("double") + 1_000_000)
    rows = stored(whitening.usable_vectors(read_source(spark, source_dir, "embeddings")).select(
        F.col("key").alias("vec_id"), on_grid.alias("x")), "vectors")
    fitted = whitening.fit_whitening(rows, components=32)
    n = F.lit(fitted.rows).cast("long")

    def squared(x, total):
        apart = F.try_subtract(F.try_multiply(x.cast("long"), n), total)
        return F.try_multiply(apart, apart)

    squares = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in fitted.sums()]), squared)
    rows = rows.withColumns({"n": n, "deviation": F.aggregate(squares, F.lit(0).cast("long"), F.try_add)})
    return whitening.whitened_rows(rows, fitted, keep=("vec_id", "n", "deviation")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many copies of each document a mix of one and a half corpora takes, with sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(read_source(spark, source_dir, "documents"), pattern=(5.0, 2.0, 1.0), share=1.5, most=2)
