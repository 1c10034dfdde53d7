"""Turns raw documents into packed training sequences, one stored table per stage.

Toxic documents go first, then all but one of each group of near-duplicates.
Passages that still occur twice are cut, personal data gets surrogates, and the
texts are tokenized and packed. Each stage reads what the stage before stored.
Columns besides ``doc_id`` and ``text`` pass through all stages but the last,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import near_texts, packing, queries, repeats, surrogates, toxicity
from portolan.llm.columns import set_aside, stored
from portolan.sources.tables import read_source


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length."""
    made = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.withColumns(made)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the grammar learned from the stored labels doesn't call toxic."""
    rows = set_aside(docs, "toxicity")
    scored = toxicity.score_toxicity(rows, read_source(spark, source_dir, "labels"))
    return scored.where(F.col("toxicity") < toxicity.TOXIC).select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose texts share at least 80 % of their five-word shingles."""
    return near_texts.drop_near_texts(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without repeated passages; a text that has none keeps its white space."""
    rows = set_aside(docs, "n_words", "n_removed", "kept_text")
    cut = repeats.remove_repeats(rows)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return with_text(cut, text).select(rows.columns).toDF(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts with surrogates in place of names, contact data, account numbers and secrets."""
    rows = set_aside(docs, "n_entities")
    replaced = surrogates.replace_entities(rows, queries.surrogate_key())
    return with_text(replaced, F.col("text")).select(rows.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of every text in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
