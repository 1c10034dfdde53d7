"""A Merkle manifest of a document table: one root digest for all rows, and a proof for each.

Every source is a tree of its own whose leaves ascend by ``doc_id``; the roots
of the sources are the leaves of a last tree. A leaf's place is a rank query on
bitmaps of the ids, so documents are never sorted. Places cut a tree into blocks
of a few levels. A task puts the digests of one block into slots and reduces
them; the roots of the blocks are the leaves of the next round. The way back down
hands every block the path from its root to the root of all.

Digests are lowercase hex text of SHA-256; a node's digest is that of its
children's digests, concatenated.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.columns import stored
from portolan.operators.numbering import number_rows

FAN = 16
DEPTH = 3
BLOCK = FAN ** DEPTH
# An id's bitmap word holds 64 ids; its 1,024 neighbours share a node of the directory, and so do 65,536 of these twice more.
WORD_BITS = 6
DIRECTORY_BITS = (10, 16, 16)
NODE = "tree string, place long, leaves long, digest string"
ABOVE = "tree string, place long, subroot string, root string, steps array<binary>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values' texts, each after its byte count and a colon; a NULL value counts as ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """Bitmaps of the ids of every tree, as words that hold an id, with the number of smaller ids outside the word.

    Takes ``tree`` and ``doc_id``, each id once per tree. Returns ``tree``,
    ``word``, ``bits``, ``before`` and ``ids``, the number in the whole tree. Counts
    of ids are added up over ever larger ranges, so that no running sum covers
    more than 65,536 entries, however large the tree.
    """
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    words = stored(ids.groupBy("tree", F.shiftright("doc_id", WORD_BITS).alias("at")).agg(F.bit_or(bit).alias("bits")), "bitmaps")
    ranges = [words.withColumn("n", F.bit_count("bits").cast("long"))]
    for bits in DIRECTORY_BITS:
        ranges.append(ranges[-1].groupBy("tree", F.shiftright("at", bits).alias("at")).agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    known = ranges.pop().select("tree", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                F.sum("n").over(whole).alias("ids"))
    for bits, part in zip(reversed(DIRECTORY_BITS), reversed(ranges)):
        earlier = Window.partitionBy("tree", "up").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        inside = part.withColumn("up", F.shiftright("at", bits)).withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        known = inside.join(known.withColumnRenamed("at", "up"), ["tree", "up"]).select(
            *[c for c in part.columns if c != "n"], (F.col("before") + F.col("inside")).alias("before"), "ids")
    return known.withColumnRenamed("at", "word")


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``place``, from 0 within each ``tree``, and the tree's number of ``leaves``.

    Ids that occur once come in their order. Rows without an id, or with one
    that repeats in their tree, follow by id and digest.
    """
    ids = leaves.where("doc_id is not null")
    repeated = stored(ids.groupBy("tree", "doc_id").count().where("count > 1").select("tree", "doc_id"), "repeated-ids")
    odd = leaves.where("doc_id is null")
    if not repeated.isEmpty():
        odd = odd.unionByName(ids.join(repeated, ["tree", "doc_id"], "left_semi").select(leaves.columns))
        ids = ids.join(repeated, ["tree", "doc_id"], "left_anti").select(leaves.columns)
    lower = F.expr("~shiftleft(-1L, int(doc_id & 63))")
    single = ids.withColumn("word", F.shiftright("doc_id", WORD_BITS)).join(id_bitmaps(ids), ["tree", "word"]).select(
        *leaves.columns, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("place"), F.col("ids").alias("leaves"))
    if odd.isEmpty():
        return single
    odd = stored(number_rows(stored(odd, "odd-leaves"), ["tree"], [F.col("doc_id"), F.col("digest")], name="place"), "odd-leaves")
    counts = single.groupBy("tree").agg(F.max("leaves").alias("n")).unionByName(
        odd.groupBy("tree").agg(F.count("*").alias("n")).withColumn("n", F.col("n"))).groupBy("tree").agg(F.sum("n").alias("all"))
    before = single.groupBy("tree").agg(F.max("leaves").alias("before"))
    after = odd.join(before, "tree", "left").select(
        *leaves.columns, (F.col("place") - 1 + F.coalesce("before", F.lit(0))).alias("place"), F.lit(0).cast("long").alias("leaves"))
    return single.unionByName(after).join(counts, "tree").withColumn("leaves", F.col("all")).drop("all")


def levels(nodes: list[bytes], whole: bool) -> list[list[bytes]]:
    """The nodes of a block level by level: up to its root if it is a whole tree, else ``DEPTH`` levels up."""
    out = [nodes]
    while len(out[-1]) > 1 if whole else len(out) <= DEPTH:
        below = out[-1]
        out.append([sha256(b"".join(below[i:i + FAN])).hexdigest().encode() for i in range(0, len(below), FAN)])
    return out


def slots(rows: pa.Table) -> tuple[list[bytes], list[int], bool]:
    """The digests of a block by slot, the slot of each row, and whether the block is its whole tree."""
    at = [p % BLOCK for p in rows["place"].to_pylist()]
    nodes = [b""] * len(at)
    for slot, node in zip(at, rows["digest"].to_pylist()):
        nodes[slot] = node.encode()
    return nodes, at, rows["leaves"][0].as_py() <= BLOCK


def path(block: list[list[bytes]], slot: int) -> list[bytes]:
    """What a node needs to reach the root of its block: per level its place in the run and the other digests there."""
    steps = []
    for level in block[:-1]:
        start, own = slot - slot % FAN, slot % FAN
        steps.append(bytes([own]) + b"".join(level[start:slot] + level[slot + 1:start + FAN]))
        slot //= FAN
    return steps


def climb(node: bytes, steps: list[bytes]) -> bytes:
    """The root that ``node`` leads to along ``steps``."""
    for step in steps:
        cut = 1 + 64 * step[0]
        node = sha256(step[1:cut] + node + step[cut:]).hexdigest().encode()
    return node


def _reduce(rows: pa.Table) -> pa.Table:
    nodes, _, whole = slots(rows)
    total = rows["leaves"][0].as_py()
    return pa.table({"tree": rows["tree"][:1], "place": pa.array([rows["place"][0].as_py() // BLOCK], pa.int64()),
                     "leaves": pa.array([-(-total // BLOCK)], pa.int64()),
                     "digest": pa.array([levels(nodes, whole)[-1][0].decode()])})


def by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))


def rounds_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the bottom of every round, and one root per tree."""
    rounds = []
    while True:
        rounds.append(nodes)
        nodes = stored(by_block(nodes.select("tree", "place", "leaves", "digest")).applyInArrow(_reduce, NODE), "manifest")
        if nodes.where("leaves > 1").isEmpty():
            return rounds, nodes


def rounds_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the steps in ``above`` (``tree``, ``place``, ``subroot``, ``root``, ``steps``) down to the nodes of the lowest round."""
    def extend(rows: pa.Table, upper: pa.Table) -> pa.Table:
        nodes, at, whole = slots(rows)
        block, rest = levels(nodes, whole), upper["steps"][0].as_py()
        n = len(at)
        return pa.table({"tree": rows["tree"], "place": rows["place"],
                         "subroot": pa.array([upper["subroot"][0].as_py()] * n, pa.string()),
                         "root": pa.array([upper["root"][0].as_py()] * n, pa.string()),
                         "steps": pa.array([path(block, slot) + rest for slot in at], pa.list_(pa.binary()))})

    for nodes in reversed(rounds):
        above = stored(_with_above(nodes.select("tree", "place", "leaves", "digest"), above).applyInArrow(extend, ABOVE), "manifest-paths")
    return above


def _with_above(nodes: DataFrame, above: DataFrame):
    return by_block(nodes).cogroup(above.groupBy("tree", F.col("place").alias("block")))


def _prove(rows: pa.Table, upper: pa.Table) -> pa.Table:
    nodes, at, whole = slots(rows)
    block, rest = levels(nodes, whole), upper["steps"][0].as_py()
    subroot, root = upper["subroot"][0].as_py(), upper["root"][0].as_py()
    proofs, folded = [], []
    for slot, claimed in zip(at, rows["claimed"].to_pylist()):
        steps = path(block, slot) + rest
        proofs.append(sha256(b"".join(s[1:] for s in steps)).hexdigest())
        folded.append(climb(claimed.encode() if claimed else nodes[slot], steps).decode())
    n = len(at)
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": pa.array([subroot] * n, pa.string()),
                     "root": pa.array([root] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
                     "folded_root": pa.array(folded, pa.string()), "verified": pa.array([f == root for f in folded], pa.bool_())})


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the manifest and check a claim about every row against it.

    ``leaves`` has ``doc_id`` (long), ``source``, ``leaf``, the digest recorded for the
    document, and ``claimed``, the digest of the document as it is found now, or
    NULL if it is the recorded one. Returns ``doc_id``, ``leaf``, ``subroot`` (of
    its source), ``root``, ``proof_sha256`` (digest of the siblings on the way
    up), ``folded_root`` (where the claimed digest leads) and ``verified``.

    Documents without a source form one of their own, which comes first. Repeated
    rows are leaves of their own. An empty table gives no rows. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = stored(leaves.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"), "claimed"), "leaves")
    bottom = stored(placed(rows), "placed-leaves")
    sources, subroots = rounds_up(bottom)
    ordered = stored(number_rows(subroots.select("tree", "digest"), [], [F.col("tree")], name="place"), "subroots")
    top = stored(ordered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(ordered.count()).cast("long").alias("leaves"),
                                "digest", F.col("tree").alias("source")), "subroots")
    rounds, root = rounds_up(top)
    start = root.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<binary>").alias("steps"))
    reached = rounds_down(rounds, start).drop("tree", "subroot").join(top.select("place", "source", "digest"), "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "steps")
    above = rounds_down(sources[1:], reached)
    return _with_above(bottom, above).applyInArrow(
        _prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
