"""Near-duplicate vectors by product quantisation with an exact rerank.

Coarse centroids split each label's vectors into inverted lists. A list stores
every vector as the codes of its residual in a few subspaces. Each vector then
probes all lists that can hold a link of it: tables of partial products give its
approximate cosine with all members, and those near the threshold are compared
exactly in double precision. Codebooks are fitted on a bounded sample; every
vector is indexed, every vector searches, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import bounded_sample, stored
from portolan.llm.graph import components

SAMPLE_ROWS = 16_000
SUBSPACES = 8
CODES = 64
LIST_ROWS = 16_000  # vectors of one label in a list; most lists are probed, so short ones would only copy more
BLOCK = 16_000  # members of one list, and as many queries, that one task compares
DISTANCES = 4_000_000  # held at once while lists are chosen


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
        for c in np.unique(nearest):
            centres[c] = x[nearest == c].mean(axis=0)
    return centres


class Codebooks:
    """Coarse centroids and, per subspace, the code words of the residuals."""

    def __init__(self, sample: np.ndarray, n_lists: int):
        self.centres = k_means(sample, n_lists)
        left = sample - self.centres[np.argmin(self.distances(sample), axis=1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [k_means(left[:, p], CODES) for p in self.parts]

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared distances to all centroids, less the squared length of each vector."""
        return (self.centres ** 2).sum(1) - 2 * x @ self.centres.T

    def lists(self, x: np.ndarray, cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """For vectors of length one, the list each belongs to and all lists that can hold a link of it.

        A member lies on its own centroid's side of the plane halfway to any
        other centroid. A list is left out only if that plane is farther from
        the vector than two linked vectors can be from each other.
        """
        reach = np.sqrt(max(0.0, 2 - 2 * cosine) + 1e-12)
        home, probed = [], []
        step = max(1, DISTANCES // len(self.centres))
        for at in range(0, len(x), step):
            distance = self.distances(x[at:at + step])
            own = np.argmin(distance, axis=1)
            behind = distance - distance[np.arange(len(own)), own][:, None]
            centre = self.centres[own]
            apart = np.sqrt(np.maximum(self.distances(centre) + (centre ** 2).sum(axis=1)[:, None], 0))
            probed += [np.flatnonzero(near) for near in behind <= 2 * reach * apart + 1e-7]
            home.append(own)
        return np.concatenate(home), probed

    def encode(self, x: np.ndarray, centre: int) -> np.ndarray:
        left = x - self.centres[centre]
        return np.column_stack([np.argmin((w ** 2).sum(1) - 2 * left[:, p] @ w.T, axis=1)
                                for p, w in zip(self.parts, self.words)])

    def cosines(self, query: np.ndarray, codes: np.ndarray, centre: int) -> np.ndarray:
        """Approximate products of one query with coded members, by table lookup."""
        total = np.full(len(codes), query @ self.centres[centre])
        for j, (p, w) in enumerate(zip(self.parts, self.words)):
            total += (w @ query[p])[codes[:, j]]
        return total


def _rows(column) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column])


def _usable(vectors: DataFrame) -> DataFrame:
    """Labelled vectors scaled to length one, as bytes; NULL, zero and not finite ones are left out."""
    kinds = dict(vectors.dtypes)
    shown = (vectors.where("vec_id is not null and label is not null and embedding is not null")
             .select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
             .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
             .where(F.exists("v", lambda x: x != 0)))

    def unit(batches):
        for batch in batches:
            made = []
            for v in batch.column(2):
                x = np.array(v.as_py(), float)
                x /= np.abs(x).max()
                made.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.binary())],
                                             names=["vec_id", "label", "v"])

    return shown.mapInArrow(unit, f"vec_id {kinds['vec_id']}, label {kinds['label']}, v binary")


def group_near_vectors(vectors: DataFrame, cosine: float = 0.93, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not NULL and their cosine is at
    least ``cosine``. Equal vectors are compared once and counted as often as
    they occur. A vector that is NULL, zero, or holds a NULL or a value that is
    not finite links with nothing. ``component_id`` is the smallest ``vec_id``
    reachable; vectors of different lengths never link.
    """
    usable = stored(_usable(vectors), "vectors")
    classes = stored(usable.groupBy("label", "v").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
                     .withColumn("width", F.length("v")), "vector-classes")
    books = {}
    widths = classes.groupBy("width", "label").count().groupBy("width").agg(F.sum("count").alias("n"), F.max("count").alias("largest"))
    for width, _, largest in sorted(tuple(r) for r in widths.orderBy(F.desc("n")).limit(64).collect()):
        sample = bounded_sample(classes.where(F.col("width") == width).select("class", "v"), F.col("class"), sample_rows).toPandas()
        books[width] = Codebooks(_rows(sample["v"]), max(1, min(4_096, largest // LIST_ROWS)))
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def assign(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for width, rows in frame.groupby("width"):
                book = shared.value.get(width)
                if book is None:  # a rare width needs no index: one list holds all
                    home, probed = np.zeros(len(rows), int), [np.zeros(1, int)] * len(rows)
                else:
                    home, probed = book.lists(_rows(rows["v"]), cosine)
                yield pa.RecordBatch.from_pandas(rows.assign(home=home, probed=probed)[names], preserve_index=False)

    names = ["label", "v", "class", "copies", "width", "home", "probed"]
    label = dict(classes.dtypes)["label"]
    placed = stored(classes.select("label", "v", "class", "copies", "width").mapInArrow(
        assign, f"label {label}, v binary, class long, copies long, width int, home long, probed array<long>"), "lists")
    key = ["label", "width", "list"]
    members = placed.withColumnRenamed("home", "list").drop("probed")
    queries = placed.withColumn("list", F.explode("probed")).drop("home", "probed")
    # Long lists are cut into blocks of members and of queries, and every two of them meet in one task.
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = stored(members.groupBy(*key).agg(blocks.alias("member_blocks")).join(
        queries.groupBy(*key).agg(blocks.alias("query_blocks")), key), "list-sizes")

    def own(n: str):
        return F.pmod(F.xxhash64("class"), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = [*key, "member_block", "query_block", "asks", "class", "copies", "v"]
    met = (members.join(sizes, key).select("*", own("member_blocks").alias("member_block"), every("query_blocks").alias("query_block"), F.lit(False).alias("asks")).select(columns)
           .unionByName(queries.join(sizes, key).select("*", every("member_blocks").alias("member_block"), own("query_blocks").alias("query_block"), F.lit(True).alias("asks")).select(columns)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_list(shared.value.get(rows["width"].iloc[0]), int(rows["list"].iloc[0]),
                           rows[~rows["asks"]], rows[rows["asks"]], cosine)

    found = stored(met.groupBy(*key, "member_block", "query_block").applyInPandas(search, "a long, b long, links long"), "vector-links")
    groups = components(found.select("a", "b")).withColumnRenamed("node", "class")
    counts = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    answers = classes.join(groups, "class", "left").join(counts, "class", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"))
    linked = usable.join(answers, ["label", "v"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def search_list(book: Codebooks | None, centre: int, members: pd.DataFrame, queries: pd.DataFrame,
                cosine: float) -> pd.DataFrame:
    """Links between the queries and the members of one list.

    Returns a row per query with links, ``links`` being their number with
    copies, and rows with ``links`` 0 that join members found together. The
    pairs ``a``, ``b`` connect what is linked without naming every link.
    """
    out: list[tuple[int, int, int]] = []
    if len(members) and len(queries):
        x, ids, copies = _rows(members["v"]), members["class"].to_numpy(), members["copies"].to_numpy()
        if book:
            codes = book.encode(x, centre)
            rebuilt = book.centres[centre] + np.concatenate([w[codes[:, j]] for j, w in enumerate(book.words)], axis=1)
            # A product with a query of length one is off by at most what the codes leave out.
            slack = np.sqrt(((x - rebuilt) ** 2).sum(axis=1)) + 1e-9
        root = np.arange(len(x))
        for i, query in zip(queries["class"].to_numpy(), _rows(queries["v"])):
            near = np.flatnonzero(book.cosines(query, codes, centre) + slack >= cosine) if book else np.arange(len(x))
            near = near[(x[near] @ query >= cosine) & (ids[near] != i)]
            if len(near):
                roots = np.unique(root[near])
                out.append((i, ids[roots[0]], copies[near].sum()))
                for other in roots[1:]:
                    out.append((ids[other], ids[roots[0]], 0))
                    root[root == other] = roots[0]
    return pd.DataFrame(np.array(out, np.int64).reshape(-1, 3), columns=["a", "b", "links"])
