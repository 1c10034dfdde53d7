"""Toxicity by a weighted finite-state grammar over clauses.

Every word becomes one symbol: an insult, a threat, a target, a negation, a
reporting verb, or nothing of note. Transducers then rewrite the string of
symbols one after the other, each reading what the one before it wrote: first
negation and reported speech disarm an insult or threat within their clause,
then a target next to what is left makes it a directed attack. What remains in
each clause is weighed, so a word counts by the clause it stands in.

Small word lists cover targets, negations, reporting and threats. The insults,
and how much each symbol weighs, are learned from labelled texts: insults are
word beginnings, so that one entry covers all endings. Labels are rare, so each
symbol starts from an expected weight, which only examples of it can change: a
directed threat counts even if no labelled text holds one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import held_out, map_columns
from portolan.llm.linear import fit_logistic, sigmoid
from portolan.llm.quality import labelled_texts

TOXIC = 0.3  # the score from which a text counts as toxic
LABELLED_ROWS = 8_000
MAX_WORDS = 300_000
TARGETS = "you your you're he she they him her them du dich dir ihr euch tu toi vous ils elles tú usted ustedes ellos"
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne pas jamais non nunca tampoco"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt destroy attack beat töten verletzen zerstören tuer blesser détruire matar herir destruir"
# Symbols of the first level; "." ends a clause and "o" is any other word.
FIXED = {w: s for s, ws in (("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("t", THREATS)) for w in ws.split()}
GRAMMAR = [
    (re.compile(r"(?<=n)([onyr]{0,2})i"), r"\1d"),       # a negated insult is denied
    (re.compile(r"(?<=n)([onyr]{0,2})t"), r"\1o"),       # a negated threat is none
    (re.compile(r"(?<=r)([oyn]{0,3})[it]"), r"\1q"),     # after a reporting verb it is quoted
    (re.compile(r"y([on]{0,2})i|i([on]{0,1})y"), r"\1\2a"),  # an insult beside its target is an attack
    (re.compile(r"t([on]{0,2})y|y([on]{0,2})t"), r"\1\2h"),  # a threat with a target is directed
]
WEIGHED = "iadqh"
# Expected log-odds of a symbol that occurs once, over log 2: insult, attack, denied insult, quoted, directed threat.
EXPECTED = (2.0, 4.0, 0.0, 0.0, 14.0)
STRIPPED = ".,;:!?\"'()[]{}|#$%&*<>=-_/"


def first_symbols(word: str, stems: dict[str, float]) -> str:
    """The symbol of one space-delimited word, with a clause end where a mark closes one."""
    bare = word.strip(STRIPPED).lower()
    symbol = "o"
    if bare in FIXED:
        symbol = FIXED[bare]
    elif any(bare[:k] in stems for k in range(3, len(bare) + 1)) or bare + "$" in stems:
        symbol = "i"
    return symbol + "." if word[-1:] in ".;:!?" else symbol


def learn_stems(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Word beginnings, and whole words marked with "$", that set toxic texts apart, with their log ratios.

    Near copies of one text would make all its words look telling, so of the
    texts that share a smallest three-word window only one is counted.
    """
    seen: set[int] = set()
    counts, totals = (Counter(), Counter()), [0, 0]
    for text, label in zip(texts, toxic):
        w = [x.strip(STRIPPED).lower() for x in text.split()]
        least = min((xxhash.xxh3_64_intdigest(" ".join(w[i:i + 3])) for i in range(max(1, len(w) - 2))), default=0)
        if least in seen:
            continue
        seen.add(least)
        totals[label] += 1
        found = set()
        for x in set(w):
            found.update(x[:k] for k in range(3, min(len(x), 12) + 1))
            found.add(x + "$")
        counts[label].update(found)
    enough = max(5, totals[1] // 200)
    stems: dict[str, float] = {}
    for stem, n in sorted(counts[1].items(), key=lambda x: (len(x[0]), x[0])):
        if n < enough:
            continue
        ratio = float(np.log((n + 0.5) / (totals[1] + 1)) - np.log((counts[0][stem] + 0.5) / (totals[0] + 1)))
        shorter = stem[:-1]
        if ratio >= 2.0 and not any(shorter[:k] in stems for k in range(3, len(shorter) + 1)):
            stems[stem] = ratio
    return stems


class ToxicityModel:
    """The grammar with its learned insults and clause weights; scores are probabilities of label 1."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.stems = learn_stems(texts, labels)
        self.symbols: dict[str, str] = {}
        self.weights = fit_logistic(self.measures(texts), labels.astype(float), expected=np.r_[EXPECTED, np.zeros(5)])
        if not len(texts):
            self.weights[-1] = -5.0  # without labels nothing is called toxic

    def __getstate__(self):
        return self.__dict__ | {"symbols": {}}

    def clauses(self, text: str) -> str:
        """The symbols of a text after all transducers, clauses separated by "."."""
        found = text.split()
        new = set(found).difference(self.symbols)
        if len(self.symbols) + len(new) > MAX_WORDS:
            self.symbols, new = {}, set(found)
        self.symbols.update((w, first_symbols(w, self.stems)) for w in new)
        line = "".join(map(self.symbols.__getitem__, found))
        if "i" in line or "t" in line:
            for rule, output in GRAMMAR:
                line = rule.sub(output, line)
        return line

    def measure(self, text: str) -> list[float]:
        """What the clauses hold: symbols by kind, clauses concerned, and their share of the text."""
        line = self.clauses(text)
        kinds = [line.count(s) for s in WEIGHED]
        n = max(1, len(line) - line.count("."))
        armed = kinds[0] + kinds[1]
        concerned = sum(1 for c in line.split(".") if "i" in c or "a" in c) if armed else 0
        return [*(np.log1p(k) for k in kinds), np.log1p(concerned), min(1.0, 20 * armed / n), float(armed > 1),
                np.log1p(n) * (armed > 0)]

    def measures(self, texts: list[str]) -> np.ndarray:
        return np.array([self.measure(t) for t in texts]).reshape(len(texts), len(WEIGHED) + 4)

    def score(self, texts: list[str]) -> np.ndarray:
        x = self.measures(texts)
        return sigmoid(x @ self.weights[:-1] + self.weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Append ``toxicity``, the probability that a text is toxic, to every row of ``docs``.

    The grammar is fitted on at most ``labelled_rows`` rows of ``labels``
    (``doc_id``, ``toxic`` 0 or 1). NULL and empty texts have no clauses and get
    the score of a text without insults. Only the text is looked at.
    """
    texts, y = labelled_texts(docs, labels, "toxic", labelled_rows)
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel([t.decode() for t in texts], y))

    def score(batch: pa.RecordBatch) -> dict:
        column = batch.column(batch.schema.get_field_index("text"))
        return {"toxicity": pa.array(model.value.score([t.as_py() or "" for t in column]))}

    return map_columns(docs, score, "toxicity double", [c for c in docs.columns if c != "toxicity"])


def toxicity_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores for all documents from a grammar that never sees the labels of one fold in four."""
    seen = labels.where(~held_out(F.col("doc_id"), 4, 2))
    scored = score_toxicity(docs.select("doc_id", "text"), seen)
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
