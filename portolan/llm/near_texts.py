"""Near-duplicate texts by a chosen-path set similarity join.

Each text is a set of word shingles. Texts with equal sets form a class, and
one of each class is compared. Independent random trees route the classes: at
every node a text goes on along one of its minwise tokens, and sometimes along
two, so that on average a pair at the similarity sought keeps one common path.
All texts that end in the same node are compared, by their sketches, however many
they are. The depth follows the number of texts, so that unrelated ones part;
the number of trees makes up for the pairs that one tree separates.

Candidates that also agree in their sketches are joined into groups, and within
each group full sets are compared: every pair that is not already connected.
Groups of any size are cut into blocks that are compared two at a time. Only
links that connect are returned, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import STEP, lists, lower_ascii, map_columns, mix, set_aside, stored, word_hashes
from portolan.llm.graph import components, spanning_links

TOKENS = 64  # minwise tokens per text
TREES = 14
LEAST_DEPTH = 3
SMALL_NODE = 50  # members of a node up to which many nodes are compared in one go
BLOCK = 1_500  # texts of one group that are compared in one task, twice
SKETCH_BLOCK = 4_000  # the same for members of a node, which are compared by their sketches
UNIT_TEXTS = 3_000
SKETCH_MARGIN = 0.25  # four standard errors of a similarity estimated from all tokens
SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * STEP) | np.uint64(1)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` consecutive words; of the whole text if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    value = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        value = mix(value * STEP + hashes[k:len(hashes) - size + 1 + k] + np.uint64(size))
    return np.unique(value)


def _sketch(shingle_words: int):
    def make(batch: pa.RecordBatch) -> dict:
        hashes, bounds = lists(batch.column(batch.schema.get_field_index("_hashes")))
        n, one, two, tokens = [], [], [], []
        with np.errstate(over="ignore"):
            for a, b in zip(bounds, bounds[1:]):
                s = shingle_set(hashes[a:b], shingle_words)
                n.append(len(s))
                one.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                two.append(int(mix(s ^ STEP).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                least = np.array([(s * seed).min() for seed in SEEDS]) if len(s) else np.zeros(TOKENS, np.uint64)
                tokens.append((mix(least) >> np.uint64(48)).astype("<u2").tobytes())
        return {"n_shingles": pa.array(n, pa.int64()), "one": pa.array(one, pa.int64()),
                "two": pa.array(two, pa.int64()), "tokens": pa.array(tokens, pa.binary())}
    return make


def descend(tokens: np.ndarray, row: np.ndarray, node: np.ndarray, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and end nodes of all paths that go ``depth`` levels down from the given rows and nodes; ``tokens`` has a row per text."""
    second = np.uint64(int((1 / similarity - 1) * 2**32))  # how often a node has two branches
    with np.errstate(over="ignore"):
        for _ in range(depth):
            draw = mix(node + STEP)
            twice = (draw >> np.uint64(32)) < second
            first_token = (draw % np.uint64(TOKENS)).astype(int)
            other = (first_token + 1 + ((draw >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(int)) % TOKENS
            at = np.r_[first_token, other[twice]]
            row, node = np.r_[row, row[twice]], np.r_[node, node[twice]]
            node = mix(mix(node ^ (at.astype(np.uint64) * STEP)) + tokens[row, at])
    return row, node


def _token_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, TOKENS)


def _block_pairs(rows: DataFrame, group: str, item: str, members: str, size: int) -> DataFrame:
    """Deal the rows of each group into units that together hold every pair of them.

    A group is cut into blocks of about ``size`` items. A unit is a pair of blocks, or the whole group if it has one block.
    """
    blocks = F.ceil(F.col(members) / size).cast("int")
    placed = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    return (placed.withColumn("other", other).where("blocks = 1 or other <> block")
            .withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))))


def _candidates(classes: DataFrame, n_classes: int, similarity: float, trees: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the classes which share a node and whose sketches agree.

    All members of a node are compared, those of a large one in pairs of blocks.
    """
    depth = max(LEAST_DEPTH, int(math.log(max(n_classes, 2)) / 3))
    roots = mix(np.arange(1, trees + 1, dtype=np.uint64))

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                tokens = _token_rows(batch.column(1)).astype(np.uint64)
                row, node = descend(tokens, np.tile(np.arange(len(tokens)), trees), np.repeat(roots, len(tokens)), depth, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(0).take(pa.array(row))],
                                                 names=["node", "class"])

    sketches = classes.select("class", "tokens")
    routed = sketches.mapInArrow(route, "node long, class long")
    held = routed.groupBy("node").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
                                      F.bit_xor(F.xxhash64("class")).alias("all")).where("low < high")
    # Near copies share nodes in many trees: equal sets of members get one name and are compared once.
    nodes = stored(routed.join(held, "node").select(F.xxhash64("n", "low", "high", "all").alias("node"), "n", "class").distinct(), "nodes")
    members = nodes.join(sketches, "class")

    def links(ids: np.ndarray, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate([
            a + spanning_links(b - a, lambda i, rest, t=tokens[a:b]: rest[(t[rest] == t[i]).mean(axis=1) >= similarity - SKETCH_MARGIN])
            for a, b in zip(bounds, bounds[1:])])
        found = first != np.arange(len(ids))
        return ids[found], ids[first[found]]

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                bounds = column.offsets.to_numpy()
                rows = column.values.slice(bounds[0], bounds[-1] - bounds[0])
                made = links(rows.field("class").to_numpy(), _token_rows(rows.field("tokens")), bounds - bounds[0])
                yield pa.RecordBatch.from_arrays([pa.array(m) for m in made], names=["a", "b"])

    def compare_unit(unit: pa.Table) -> pa.Table:
        made = links(unit["class"].to_numpy(), _token_rows(unit["tokens"]), np.array([0, unit.num_rows]))
        return pa.table([pa.array(m) for m in made], names=["a", "b"])

    small = members.where(F.col("n") <= SMALL_NODE).groupBy("node").agg(F.collect_list(F.struct("class", "tokens")).alias("members"))
    large = _block_pairs(members.where(F.col("n") > SMALL_NODE), "node", "class", "n", SKETCH_BLOCK)
    return small.select("members").mapInArrow(compare, "a long, b long").unionByName(
        large.select("unit", "class", "tokens").groupBy("unit").applyInArrow(compare_unit, "a long, b long"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected to by links of at least ``percent`` Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.r_[0, np.cumsum(sizes)]
    present = np.zeros(int(item.max()) + 1, bool)
    live = [len(sets), owner, item]

    def neighbours(i: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) < live[0] // 2:  # forget the items of sets already reached
            keep = np.isin(live[1], rest)
            live[:] = len(rest), live[1][keep], live[2][keep]
        own = item[bounds[i]:bounds[i + 1]]
        present[own] = True
        common = np.bincount(live[1][present[live[2]]], minlength=len(sets))[rest]
        present[own] = False
        return rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]

    return spanning_links(len(sets), neighbours)


def _confirmed(docs: DataFrame, grouped: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes, from the full sets of all classes in a group."""
    sizes = grouped.groupBy("component").agg(F.count("*").alias("members"))
    n_units = max(1, grouped.count() // UNIT_TEXTS)
    placed = grouped.join(sizes, "component").withColumnRenamed("class", "doc_id")
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    # A merge join at every size: a broadcast that holds on small tables would only hide what large ones move.
    whole = (texts.join(placed.hint("merge"), ["doc_id", "_text"]).dropDuplicates(["doc_id", "_text"])
             .select("doc_id", "component", "members", word_hashes(lower_ascii(F.col("text"))).alias("_hashes")))

    def sets(batch: pa.RecordBatch) -> dict:
        hashes, bounds = lists(batch.column(batch.schema.get_field_index("_hashes")))
        with np.errstate(over="ignore"):
            return {"items": pa.array([shingle_set(hashes[a:b], shingle_words).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())}

    made = map_columns(whole, sets, "items binary", ["doc_id", "component", "members"])
    met = _block_pairs(made, "component", "doc_id", "members", BLOCK)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, unit in rows.groupby("unit"):
            ids = unit["doc_id"].to_numpy()
            if len(ids) > 1:
                first = linked([np.frombuffer(s, np.uint64) for s in unit["items"]], percent)
                found.append(np.column_stack([ids, ids[first]])[first != np.arange(len(ids))])
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return (met.withColumn("bin", F.when(F.col("blocks") > 1, F.col("unit")).otherwise(F.pmod("unit", F.lit(n_units))))
            .select("bin", "unit", "doc_id", "items").groupBy("bin").applyInPandas(compare, "a long, b long"))


def drop_near_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near-duplicate texts.

    The document with the smallest id stays, once if its row is repeated. Rows
    without words or without an id are in no group and all stay.
    """
    answers = group_near_texts(docs, shingle_words, percent)
    winners = answers.where("n_shingles > 0 and doc_id is not null").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_text")).alias("first")).select("first.*", F.lit(True).alias("_first"))
    texts = set_aside(docs, "_text", "_first").withColumn("_text", F.xxhash64("text"))
    alone = F.col("doc_id").isNull() | F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    first = texts.where(~alone).join(winners, ["doc_id", "_text"]).dropDuplicates(["doc_id", "_text"])
    own = texts.drop("_text").columns
    return first.select(own).unionByName(texts.where(alone).select(own)).toDF(*docs.columns)


def group_near_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``_text``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``shingle_words``-word shingles (A-Z
    in lower case) have at least ``percent`` Jaccard similarity.
    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks the rows that carry it; ``_text`` is a hash of the text. NULL, empty and blank texts have no
    shingles, link with nothing and are kept. Rows that repeat an id and text
    get the same answer.
    """
    sketches = stored(map_columns(
        docs.select("doc_id", F.xxhash64("text").alias("_text"), word_hashes(lower_ascii(F.col("text"))).alias("_hashes")),
        _sketch(shingle_words), "n_shingles long, one long, two long, tokens binary", ["doc_id", "_text"]), "sketches")
    set_of = ["n_shingles", "one", "two"]
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*set_of).agg(
        F.min(F.struct("doc_id", "_text")).alias("first"), F.min("tokens").alias("tokens"))
        .select(*set_of, F.col("first.doc_id").alias("class"), F.col("first._text").alias("_text"), "tokens"), "classes")
    groups = components(_candidates(classes, classes.count(), percent / 100, trees))
    grouped = stored(groups.withColumnRenamed("node", "class").join(classes.select("class", "_text"), "class"), "groups")
    found = components(_confirmed(docs, grouped, shingle_words, percent))
    named = classes.select(*set_of, "class").join(found.withColumnRenamed("node", "class"), "class", "left").select(
        *set_of, F.coalesce("component", "class").alias("component_id"))
    return sketches.join(named, set_of, "left").select(
        "doc_id", "_text", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
