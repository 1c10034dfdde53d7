"""Quality rules: counts per document, fixed limits, and an isolation forest over the rest.

Documents whose counts are easy to split off from all others reach a leaf of a
random tree early. The mean depth over many trees gives an anomaly score; the
score above which a document is rejected comes from all labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import STEP, bounded_sample, lists, map_columns, mix, stored, words

SYMBOLS = "#*$%&|<>"
TREES = 200
ROWS_PER_TREE = 256
DIGITS = 5  # of an anomaly score when scores are counted, which bounds the number of different ones
SHARES = ["words_log", "mean_word", "symbol_share", "line_share", "repeat_share", "upper_share", "mark_share",
          "distinct_share"]


def count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeats(batch: pa.RecordBatch) -> dict:
    """Words in three-word windows that occur twice or more, and distinct words, per document."""
    hashes, bounds = lists(batch.column(batch.schema.get_field_index("_hashes")))
    repeated, distinct = [], []
    with np.errstate(over="ignore"):
        for a, b in zip(bounds, bounds[1:]):
            w = hashes[a:b]
            distinct.append(len(np.unique(w)))
            if b - a < 3:
                repeated.append(0)
                continue
            windows = mix(mix(w[:-2] * STEP + w[1:-1]) * STEP + w[2:])
            _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
            hit = np.zeros(b - a, bool)
            twice = counts[place] > 1
            for k in range(3):
                hit[k:b - a - 2 + k] |= twice
            repeated.append(int(hit.sum()))
    return {"n_repeat_words": pa.array(repeated, pa.int64()), "n_distinct_words": pa.array(distinct, pa.int64())}


def rule_statistics(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, per document; a NULL text counts as one without words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    all_words = words(text)
    counted = docs.select(
        "doc_id", F.transform(all_words, lambda w: F.xxhash64(w)).alias("_hashes"),
        F.size(all_words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
        count_of(text, "!?;:=_~^@").alias("n_marks"))
    keep = [c for c in counted.columns if c != "_hashes"]
    return map_columns(counted, _repeats, "n_repeat_words long, n_distinct_words long", keep)


def with_shares(stats: DataFrame) -> DataFrame:
    """Append the statistics as shares, which do not depend on a document's length."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    made = [F.log1p("n_words"), F.col("word_chars") / n, F.col("n_symbols") / chars,
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / n,
            F.col("n_upper") / chars, F.col("n_marks") / chars, F.log1p("n_distinct_words") / F.log1p(n)]
    return stats.withColumns(dict(zip(SHARES, (m.cast("double") for m in made))))


def base_failed() -> Column:
    """Documents that the fixed limits reject: short ones, and those of mostly repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def expected_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random search tree of n rows ends."""
    n = np.asarray(n, float)
    full = 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, full, np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random axis-parallel splits; trees are arrays in heap order, so node i has children 2i+1 and 2i+2."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.size = min(rows_per_tree, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.size)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.axis = np.full((trees, nodes), -1)
        self.cut = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        for t in range(trees):
            chosen = rows[rng.choice(len(rows), self.size, replace=False)] if self.size else rows
            self._grow(t, 0, 0, chosen, rng)

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, rng) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            self.length[t, node] = depth + expected_depth(len(rows))
            return
        axis = rng.choice(spread)
        cut = rng.uniform(rows[:, axis].min(), rows[:, axis].max())
        self.axis[t, node], self.cut[t, node] = axis, cut
        left = rows[:, axis] <= cut
        self._grow(t, 2 * node + 1, depth + 1, rows[left], rng)
        self._grow(t, 2 * node + 2, depth + 1, rows[~left], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; about 0.5 is ordinary."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for t in range(len(self.axis)):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                axis = self.axis[t, node]
                right = rows[at_row, axis] > self.cut[t, node]
                node = np.where(axis < 0, node, 2 * node + 1 + right)
            total += self.length[t, node]
        return 2.0 ** (-total / len(self.axis) / max(float(expected_depth(max(self.size, 2))), 1e-9))


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float = 3.0) -> float:
    """The score above which rejecting is right most often; a good document lost costs ``cost`` bad ones kept.

    ``good`` and ``bad`` count the documents with each of the different ``scores``. Without any nothing is rejected.
    """
    if not len(scores):
        return 1.0
    order = np.argsort(-scores)
    gain = np.cumsum(bad[order] - cost * good[order])
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return 1.0
    after = scores[order][best + 1] if best + 1 < len(order) else 0.0
    return float((scores[order][best] + after) / 2)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``anomaly`` and ``kept`` per row of ``docs``.

    Each tree of the forest is grown on its own few random documents, as larger
    draws hide anomalies behind each other. They come from all documents that
    pass the fixed limits, by a hash of ``doc_id``. All labelled documents among
    these (``labels.quality``, 1 is good) set the threshold. Every document is
    counted and scored. A NULL or empty text fails.
    """
    stats = with_shares(stored(rule_statistics(docs), "rule-statistics")).withColumn("base_failed", base_failed())
    passed = stats.where(~F.col("base_failed"))
    drawn = bounded_sample(passed.select("doc_id", *SHARES), F.col("doc_id"), TREES * ROWS_PER_TREE).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(IsolationForest(drawn[SHARES].to_numpy(float)))

    def score(batch: pa.RecordBatch) -> dict:
        rows = np.column_stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in SHARES])
        return {"anomaly": pa.array(model.value.score(rows))}

    keep = [c for c in stats.columns if c not in SHARES]
    scored = stored(map_columns(stats, score, "anomaly double", keep), "rule-scores")
    level = F.round("anomaly", DIGITS)
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = scored.where(~F.col("base_failed")).join(marked, "doc_id").groupBy(level.alias("score")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")).toPandas()
    threshold = best_threshold(*(known[c].to_numpy() for c in ("score", "good", "bad")))
    return scored.withColumn("kept", ~F.col("base_failed") & (level <= threshold))


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule counts and the verdict for every document."""
    return apply_rules(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
