"""A quality classifier: n-gram indicators scaled by naive Bayes ratios under a linear SVM.

Junk shows in how words are written and in which words they are. A document's
features are the n-grams of up to three word forms (case, length, the marks at
the end, whether a word repeats the one before) and those of up to two words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import STEP, bounded_sample, held_out, map_columns, mix
from portolan.llm.linear import fit_hinge, fit_logistic, sigmoid

FEATURE_BITS = 16  # for the n-grams of forms, and again for those of words
WORD_SHARE = 0.5  # length of the words' part of a feature vector against that of the forms
LABELLED_ROWS = 12_000
CHUNK_BYTES = 4_000_000
# Character classes: 1 lower case or not ASCII, 2 upper case, 3 digit; each ASCII mark is its own class.
CLASS = np.arange(256, dtype=np.uint64)
CLASS[97:123] = 1
CLASS[128:] = 1
CLASS[65:91] = 2
CLASS[48:58] = 3
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def _forms(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each word ``buffer[start:end]``: its form, and its spelling without case and end marks."""
    last = end - 1
    kind = CLASS[buffer]
    form = kind[start]
    for back in range(3):
        form = form * np.uint64(256) + kind[np.maximum(last - back, start)]
    place = np.arange(len(buffer)) - np.repeat(start, np.diff(np.r_[start, len(buffer)]))
    power = np.multiply.accumulate(np.full(int(place.max(initial=0)) + 1, STEP))
    spelled = np.where(buffer == 32, np.uint64(0), BYTE_VALUE[buffer] * power[np.maximum(place, 0)])
    word = np.add.reduceat(spelled, start)
    bare = np.where((kind <= 3) & (buffer > 3), BYTE_VALUE[np.where(kind == 2, buffer | 32, buffer)] * power[np.maximum(place, 0)], np.uint64(0))
    again = np.r_[False, word[1:] == word[:-1]]
    form = form * np.uint64(8) + again.astype(np.uint64) * np.uint64(4) + np.minimum((end - start) // 8, 3).astype(np.uint64)
    return form, np.add.reduceat(bare, start)


def features(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct hashed features of every text; none for a text without words."""
    clean = [b" ".join(t.split()) for t in texts]
    out: list[np.ndarray] = []
    at = 0
    with np.errstate(over="ignore"):
        while at < len(clean):
            size, stop = 0, at
            while stop < len(clean) and (stop == at or size + len(clean[stop]) <= CHUNK_BYTES):
                size += len(clean[stop]) + 1
                stop += 1
            out += _chunk_features(clean[at:stop])
            at = stop
    return out


def _chunk_features(clean: list[bytes]) -> list[np.ndarray]:
    filled = [t for t in clean if t]
    none = np.zeros(0, np.int64)
    if not filled:
        return [none] * len(clean)
    buffer = np.frombuffer(b" ".join(filled), np.uint8)
    gaps = np.flatnonzero(buffer == 32)
    start, end = np.r_[0, gaps + 1], np.r_[gaps, len(buffer)]
    form, word = _forms(buffer, start, end)
    counts = [t.count(b" ") + 1 for t in filled]
    bounds = np.r_[0, np.cumsum(counts)]
    shift = np.uint64(64 - FEATURE_BITS)
    one = mix(form * STEP + np.uint64(1)) >> shift
    two = mix(mix(form[:-1] * STEP) + form[1:] + np.uint64(2)) >> shift
    three = mix(mix(mix(form[:-2] * STEP) + form[1:-1]) * STEP + form[2:] + np.uint64(3)) >> shift
    words = np.uint64(1 << FEATURE_BITS)
    single = (mix(word * STEP + np.uint64(4)) >> shift) + words
    double = (mix(mix(word[:-1] * STEP) + word[1:] + np.uint64(5)) >> shift) + words
    found = iter([np.unique(np.concatenate([one[a:b], two[a:b - 1], three[a:max(a, b - 2)], single[a:b], double[a:b - 1]])).astype(np.int64)
                  for a, b in zip(bounds, bounds[1:])])
    return [next(found) if t else none for t in clean]


class QualityModel:
    """Fitted on texts and 0/1 labels; scores are probabilities of label 1."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        n = 2 << FEATURE_BITS
        rows = features(texts)
        good = labels == 1
        seen = np.ones((2, n))
        for at, label in zip(rows, good):
            seen[int(label), at] += 1
        per_class = np.array([max(1, (~good).sum()), max(1, good.sum())]) + 2.0
        self.ratio = np.log(seen[1] / per_class[1]) - np.log(seen[0] / per_class[0])
        self.ratio[(seen.sum(axis=0) < 5)] = 0.0  # seen in fewer than three labelled texts
        y = np.where(good, 1.0, -1.0)
        cost = np.where(good, len(y) / per_class[1], len(y) / per_class[0]) / 2
        self.weights = fit_hinge([(at, self._values(at)) for at in rows], y, n, cost)
        self.curve = np.zeros(2)
        self.curve = fit_logistic(self._margins(rows)[:, None], good.astype(float))

    def _values(self, at: np.ndarray) -> np.ndarray:
        value = self.ratio[at]
        forms = np.searchsorted(at, 1 << FEATURE_BITS)
        for part, share in ((value[:forms], 1.0), (value[forms:], WORD_SHARE)):
            part *= share / max(float(np.sqrt(part @ part)), 1e-9)
        return value

    def _margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[at] @ self._values(at) + self.weights[-1] for at in rows])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self._margins(features(texts)) * self.curve[0] + self.curve[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` labelled texts, the first by a hash of ``doc_id``; each distinct text counts once."""
    marked = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("_label"))
    chosen = bounded_sample(marked, F.col("doc_id"), rows)  # at most ``rows`` small rows
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "_label").limit(2 * rows).collect())
    distinct = {bytes(r["text"]): r["_label"] for r in sorted(found, key=lambda r: (bytes(r["text"]), r["_label"]))}
    return list(distinct), np.array(list(distinct.values()), int)


def score_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Append ``score``, the probability that a text is good, to every row of ``docs``.

    The model is fitted on at most ``labelled_rows`` rows of ``labels``
    (``doc_id``, ``quality`` 0 or 1). NULL and empty texts get the score of a
    text without features. Only the text is looked at.
    """
    texts, y = labelled_texts(docs, labels, "quality", labelled_rows)
    model = docs.sparkSession.sparkContext.broadcast(QualityModel(texts, y))

    def score(batch: pa.RecordBatch) -> dict:
        column = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        return {"score": pa.array(model.value.score([t.as_py() or b"" for t in column]))}

    return map_columns(docs, score, "score double", [c for c in docs.columns if c != "score"])


def quality_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores for all documents from a model that never sees the labels of one fold in five."""
    seen = labels.where(~held_out(F.col("doc_id"), 5, 0))
    scored = score_quality(docs.select("doc_id", "text"), seen)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
