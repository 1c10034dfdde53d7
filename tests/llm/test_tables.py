"""The manifest, the source mix and the whitening against plain Python and numpy. All texts and vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import manifest, mixing, whitening

DOCS = "doc_id long, source string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    """Proofs for (doc_id, source, leaf, claimed), worked out with one list per source."""
    sources = sorted({s for _, s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, order = {}, {}
    for s in sources:
        own = [r for r in rows if r[1] == s]
        ids = [r[0] for r in own]
        order[s] = sorted(own, key=lambda r: (r[0] is None or ids.count(r[0]) > 1 if len(own) < 100 else False,
                                              r[0] is not None, r[0] or 0, r[2]))
        trees[s] = tree([r[2] for r in order[s]])
    top = tree([trees[s][-1][0] for s in sources])
    out = []
    for k, s in enumerate(sources):
        for i, (doc_id, _, leaf, claimed) in enumerate(order[s]):
            siblings, node = "", claimed or leaf
            for levels, place in ((trees[s], i), (top, k)):
                for level in levels[:-1]:
                    start = place // 16 * 16
                    run = level[start:start + 16]
                    before, after = "".join(run[:place - start]), "".join(run[place - start + 1:])
                    siblings, node, place = siblings + before + after, sha(before + node + after), place // 16
            out.append((doc_id, leaf, trees[s][-1][0], top[-1][0], sha(siblings), node, node == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [(1,), (17, 1), (4_096, 3), (4_097, 40, 256)])
def test_manifest_matches_lists(spark, sizes):
    rows = [(i * 37 - 500 if s else i * 1_000_003, None if s == 1 else f"é{s}", sha(f"{s} {i}"), sha("x") if i % 5 == 0 else None)
            for s, n in enumerate(sizes) for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").withColumn("tree", F.lit(1))
    assert sorted(map(tuple, manifest.manifest(leaves).collect()), key=str) == expected_manifest(rows)


def test_manifest_places_repeated_and_missing_ids_last(spark):
    rows = [(i, "a", sha(str(n)), None) for n, i in enumerate([5, 3, None, 3, 3, 9, None, -7, 2**62, -2**63])] + [(None, None, sha("z"), None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string")
    assert sorted(map(tuple, manifest.manifest(leaves).collect()), key=str) == expected_manifest(rows)
    assert manifest.manifest(leaves.limit(0)).collect() == []


def test_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "é-")], DOCS).select(manifest.digest(*map(F.col, ("doc_id", "source", "text"))).alias("d")).first()
    assert row.d == sha("1:1-3:é-")


def test_mix_meets_targets_with_whole_copies(spark):
    rng = np.random.default_rng(4)
    lengths = {None: [5, 0, 7], "a": rng.integers(1, 400, 300).tolist(), "b": [9] * 1_000, "c": rng.integers(1, 30, 50).tolist(), "none": [0]}
    rows = [(i, s, "w " * n if n else None) for s, all_ in lengths.items() for i, n in enumerate(all_)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "at": F.lit("x")})
    mixed = mixing.mix_sources(docs, pattern=(5.0, 2.0, 1.0)).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all() and (mixed.taken == mixed["copies"] * mixed["size"]).all()
    size = {s: sum(n) for s, n in lengths.items()}
    open_, target, left = ["a", "b", "c", "none", None], {}, 1.5 * sum(size.values())
    weight = dict(zip(open_, [5, 2, 1, 5, 2]))
    while open_:  # hand out by weight until no source exceeds twice its size
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] >= 2 * size[s]]
        target |= {s: 2 * size[s] if s in full else level * weight[s] for s in open_}
        left -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    by_size = mixed.groupby("source_size").agg(target=("target", "max"), taken=("taken", "sum"))
    for s in lengths:
        assert by_size.target[size[s]] == pytest.approx(target[s], rel=1e-9)
        assert abs(by_size.taken[size[s]] - target[s]) <= max(9, 0.001 * target[s])
    again = mixing.mix_sources(docs.repartition(5), pattern=(5.0, 2.0, 1.0)).toPandas()
    key = ["source_size", "doc_id"]
    assert again.sort_values(key).copies.tolist() == mixed.sort_values(key).copies.tolist()
    assert mixing.mix_sources(docs.limit(0), pattern=(1.0,)).collect() == []


def test_rates_fall_exponentially_with_length(spark):
    lengths = spark.createDataFrame([("=a", n, 100) for n in range(1, 50)], "at string, size long, docs long")
    total = 100 * sum(range(1, 50))
    sources = spark.createDataFrame([("=a", total, 0.4 * total)], "at string, source_size long, target double")
    found = mixing.tilts(lengths, sources, 2).first()
    rates = np.exp(found.tilt * np.arange(1, 50) / found.unit)
    assert found.tilt < 0 and 100 * (rates * np.arange(1, 50)).sum() == pytest.approx(0.4 * total, rel=1e-6)


@pytest.mark.parametrize("width,wanted", [(1, 32), (40, 32), (150, 10)])
def test_leading_eigenpairs_match_numpy(width, wanted):
    x = np.random.default_rng(width).standard_normal((4 * width, width))
    matrix = x.T @ x
    values, axes = whitening.leading_eigenpairs(lambda block: matrix @ block, width, wanted)
    k = min(width, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-11 * values[0] and np.allclose(axes.T @ axes, np.eye(k), atol=1e-13)


def test_whitening_matches_numpy_and_leaves_out_odd_vectors(spark):
    x = 1e6 + np.rint(30 * np.random.default_rng(2).standard_normal((300, 6)) @ np.diag([1, 2, 3, 4, 5, 0]))
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    vectors = spark.createDataFrame(list(enumerate([*x.tolist(), *odd])), "vec_id long, embedding array<double>").withColumn("x", F.lit("a"))
    found = whitening.whiten(vectors, components=32).toPandas()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]  # the sixth dimension is constant
    want, got = centred @ axes / np.sqrt(values), found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10) and found.identity_error.max() < 1e-10
    assert np.allclose(found.groupby("component").explained.first(), values / np.trace(centred.T @ centred / len(x)))
    rows = whitening.usable_vectors(vectors)
    assert whitening.fit_whitening(rows).sums() == x.sum(axis=0).astype(int).tolist()
    for few in (vectors.limit(0), vectors.limit(1)):
        assert whitening.whiten(few).collect() == []
