"""Mixing sources to target weights: how often each document enters a training mix.

Every source has a target number of words. Among all document rates that meet
the targets, the ones closest to one copy each in relative entropy are
exponentials of the document's length, with one tilt per source. The tilts
solve a convex dual problem by Newton steps, and the rates are rounded to whole
copies. A rate depends only on source and length, so the steps run on a table
of lengths with their number of documents, far smaller than the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import stored, words
from portolan.operators.joins import checked_broadcast
from portolan.operators.numbering import number_rows

CLOSE = 1e-7  # relative error of a source's expected words
STEPS = 200


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight``: shares of ``total`` by weight, none above ``most`` times its source.

    What a full source can't take is shared among the others by weight. The
    common level, words per unit of weight, rises until no further source is full.
    """
    cap, level = F.col("source_size") * F.lit(float(most)), 0.0
    while True:
        full = cap <= level * F.col("weight")
        held = sources.agg(F.sum(F.when(full, cap)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not held["open"]:
            break
        risen = (total - (held["full"] or 0.0)) / held["open"]
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(cap, level * F.col("weight")))


def tilts(lengths: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Add ``unit`` and ``tilt`` to ``sources``, so that rates of ``least(most, exp(tilt * size / unit))`` meet the targets.

    Newton steps on the dual of all sources at once; one that would leave the
    interval known to hold the answer halves this interval instead.
    """
    lengths = lengths.where("size > 0")
    units = lengths.groupBy("at").agg((F.sum(F.col("docs") * F.col("size") * F.col("size").cast("double"))
                                       / F.sum(F.col("docs") * F.col("size"))).alias("unit"))
    log_most, share = float(np.log(most)), F.try_divide("target", "source_size")
    # With the upper tilt even the shortest text has the highest rate; with the lower one no text exceeds the target's share.
    state = sources.where("source_size > 0").join(units, "at").withColumns({
        "low": F.when(share < 1, F.col("unit") * F.ln(share)).otherwise(0.0),
        "high": F.when(share > 1, F.col("unit") * log_most).otherwise(0.0)}).withColumn(
        "tilt", F.when(share >= most * (1 - CLOSE), F.col("high")).otherwise(F.greatest("low", F.least("high", share - 1))))
    z = F.col("size") / F.col("unit")
    power = F.col("tilt") * z
    taken = F.col("docs") * F.col("size") * F.exp(F.least(power, F.lit(log_most)))
    over = F.col("_words") - F.col("target")
    is_open = F.abs(over) > CLOSE * F.col("target")
    newton = F.col("tilt") - F.try_divide(over, F.col("_slope"))
    halfway = (F.col("_low") + F.col("_high")) / 2
    moved = F.when((newton > F.col("_low")) & (newton < F.col("_high")), newton).otherwise(halfway)
    for _ in range(STEPS):
        state = stored(state, "tilts")
        if "open" in state.columns and state.where("open").isEmpty():
            break
        sums = lengths.join(checked_broadcast(state.select("at", "unit", "tilt")), "at").groupBy("at").agg(
            F.sum(taken).alias("_words"), F.sum(F.when(power < log_most, taken * z).otherwise(0.0)).alias("_slope"))
        bounds = state.join(sums, "at").withColumns({
            "_low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
            "_high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))})
        narrow = F.col("_high") - F.col("_low") <= 1e-12 * (F.abs("_low") + F.abs("_high"))
        state = bounds.select("at", "source_size", "target", "unit", F.col("_low").alias("low"), F.col("_high").alias("high"),
                              F.when(is_open, moved).otherwise(F.col("tilt")).alias("tilt"), (is_open & ~narrow).alias("open"))
    return state


def whole_copies(most: float):
    """Copies of all documents of one length, for the lengths of one source.

    The longest come first, and what rounding leaves over is passed on to the
    next shorter length, so a source misses its target by about its shortest
    text. The lengths of a source are few: k different ones need k * k / 2 words.
    """
    def round_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        copies, left = [], 0.0
        for size, docs, rate in zip(rows["size"].tolist(), rows["docs"].tolist(), rows["rate"].tolist()):
            wanted = docs * rate
            made = min(max(round(wanted + left / size), 0), int(most * docs))
            left += (wanted - made) * size
            copies.append(made)
        return rows[["at", "size", "docs"]].assign(copies=copies)
    return round_source


def ordered_sources(sizes: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """``at``, ``source``, ``source_size`` and a ``weight`` from ``pattern``, repeated over the sources by code point, NULL last."""
    sources = stored(sizes.groupBy("at", "source").agg(F.sum("size").alias("source_size")), "sources")
    placed = number_rows(sources, [], [F.col("source").asc_nulls_last()], name="place")
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return placed.withColumn("weight", F.get(weights, ((F.col("place") - 1) % len(pattern)).cast("int"))).drop("place")


def mix_sources(docs: DataFrame, pattern: tuple[float, ...], share: float = 1.5, most: int = 2,
                text: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``, the words of all copies.

    ``share`` is the size of the mix against the corpus and ``most`` the highest
    number of copies of a document. A document without words, or with a NULL
    text, is not taken; documents without a source form a source of their own.
    Which of several equally long documents get the extra copy depends on a hash
    of ``doc_id``, so that reruns agree; of rows with equal ``doc_id`` and length
    any may get it. Other columns of ``docs`` are ignored.
    """
    # A NULL source can't be joined on, so ``at`` stands for it.
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("at"),
                               F.size(words(F.col("text") if text is None else text)).cast("long").alias("size")), "sizes")
    lengths = stored(sizes.groupBy("at", "size").agg(F.count("*").alias("docs")), "lengths")
    sources = stored(ordered_sources(sizes, pattern), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = stored(source_targets(sources, share * total, most), "targets")
    tilted = tilts(lengths, sources, most).select("at", "unit", "tilt")
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(float(np.log(most)))))
    copies = stored(lengths.where("size > 0").join(tilted, "at").select("at", "size", "docs", rate.alias("rate")).groupBy("at").applyInPandas(
        whole_copies(most), "at string, size long, docs long, copies long"), "copies")
    numbered = number_rows(sizes, ["at", "size"], [F.xxhash64("doc_id"), F.col("doc_id")], name="place")
    each = F.expr("copies div docs") + F.when(F.col("place") <= F.col("copies") % F.col("docs"), 1).otherwise(0)
    return (numbered.join(checked_broadcast(copies), ["at", "size"], "left")
            .join(checked_broadcast(sources.select("at", "source_size", "target")), "at")
            .select("doc_id", "size", "source_size", "target", F.coalesce(each, F.lit(0)).cast("long").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))
