"""Whitening of embeddings: centred projections on the leading principal axes, each scaled to variance one.

The covariance matrix is never formed. A Jacobi-Davidson search only asks for
its product with a few vectors at a time, which one pass over the centred rows
gives; what reaches Spark's driver has the size of those vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import stored

# Residuals relative to the largest eigenvalue: what sums over many rows leave of double precision.
CONVERGED = 1e-13
GUARD = 8  # vectors searched besides the wanted ones, so that the last wanted one converges as well
INNER_STEPS = 4
ROUNDS = 300


def minimal_residuals(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right`` for a symmetric product, one per column, after ``steps`` of MINRES."""
    x = np.zeros_like(right)
    left = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(left, 1e-300), np.zeros_like(right)
    w, w_old = np.zeros_like(right), np.zeros_like(right)
    off = np.zeros(right.shape[1])
    c, c_old, s, s_old = np.ones_like(off), np.ones_like(off), np.zeros_like(off), np.zeros_like(off)
    for _ in range(steps):
        z = product(v)
        on = (v * z).sum(axis=0)
        z = z - on * v - off * v_old
        off_new = np.linalg.norm(z, axis=0)
        diagonal = c * on - c_old * s * off
        length = np.maximum(np.hypot(diagonal, off_new), 1e-300)
        w, w_old = (v - s_old * off * w_old - (s * on + c_old * c * off) * w) / length, w
        c, c_old, s, s_old = diagonal / length, c, off_new / length, s
        x += c * left * w
        left = -s * left
        v, v_old, off = z / np.maximum(off_new, 1e-300), v, off_new
    return x


def outside(found: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``found``."""
    for _ in range(2):
        new = new - found @ (found.T @ new)
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 1e-12] / lengths[lengths > 1e-12]
        if new.shape[1]:
            u, sizes, _ = np.linalg.svd(new, full_matrices=False)
            new = u[:, sizes > 1e-10]
    return new


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                       seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Jacobi-Davidson: Rayleigh-Ritz within a growing subspace, extended by
    approximate solutions of the correction equation projected away from the
    pair itself and from the pairs already locked. All open pairs are corrected
    together, so an inner step costs one call of ``product`` for all of them.
    """
    wanted = min(wanted, width)
    block = min(width, wanted + GUARD)
    random = np.random.default_rng(seed)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = np.linalg.qr(random.standard_normal((width, block)))[0]
    images = product(basis)
    whole = False
    for _ in range(ROUNDS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        rest = images - basis * ritz
        rest -= locked @ (locked.T @ rest)
        top = max(values.max(initial=0.0), ritz.max(initial=0.0), 1e-300)
        done = (np.linalg.norm(rest, axis=0) <= CONVERGED * top) | whole
        # Only the leading pairs are locked, so that none is passed over.
        lock = len(done) if done.all() else int(np.argmin(done))
        locked, values = np.column_stack([locked, basis[:, :lock]]), np.append(values, ritz[:lock])
        basis, images, rest, ritz = basis[:, lock:], images[:, lock:], rest[:, lock:], ritz[lock:]
        if len(values) >= wanted and not (len(ritz) and ritz[0] > np.sort(values)[-wanted]) or whole:
            order = np.argsort(-values)[:wanted]
            return values[order], locked[:, order]
        if basis.shape[1] > 3 * block:
            basis, images = basis[:, :block], images[:, :block]
        aims = min(block, len(ritz))
        pair, shift = basis[:, :aims], ritz[:aims]

        def project(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - pair * (pair * x).sum(axis=0)

        def corrected(x: np.ndarray) -> np.ndarray:
            x = project(x)
            return project(product(x) - shift * x)

        known = np.column_stack([locked, basis])
        new = outside(known, minimal_residuals(corrected, -project(rest[:, :aims]), INNER_STEPS)) if aims else known[:, :0]
        if not new.shape[1] and known.shape[1] < width:  # a start that missed a direction
            new = outside(known, random.standard_normal((width, min(block, width - known.shape[1]))))
        if new.shape[1]:
            basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
        # Once the subspace is the whole space, Rayleigh-Ritz is exact up to rounding.
        whole = locked.shape[1] + basis.shape[1] >= width
    raise RuntimeError(f"no convergence within {ROUNDS} rounds")


@dataclass
class Whitening:
    """Axes fitted on a table of vectors.

    A centred entry is ``(x - near) - offset``, with whole numbers in ``near``,
    so that nothing is lost where the values are large against their spread.
    """

    rows: int
    near: np.ndarray
    offset: np.ndarray
    axes: np.ndarray      # unit vectors as columns
    variances: np.ndarray
    total: float          # variance over all dimensions

    def sums(self) -> list[int]:
        """The sum of every dimension over the rows; exact for vectors of whole numbers."""
        return [self.rows * int(a) + int(np.rint(b * self.rows)) for a, b in zip(self.near, self.offset)]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near) - self.offset

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``, the vectors as doubles, without those that are NULL, empty or hold a NULL or a value that is not finite.

    Vectors need one length. Where lengths differ, only those of the most frequent one remain.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    found = vectors.select(F.col(key).alias("key"), x.alias("x")).where(
        F.col("x").isNotNull() & (F.size("x") > 0)
        & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    widths = found.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return found.where(F.size("x") == (widths["width"] if widths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(x)`` over blocks ``x`` of the vectors; each task sends one array to be added."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(matrix(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"])

    parts = rows.select("x").mapInArrow(run, "part array<double>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("s")).toPandas()
    return sums.sort_values("pos")["s"].to_numpy() if len(sums) else None


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening:
    """Fit the axes on all ``rows`` (column ``x``). Axes without variance are left out; without rows there are none."""
    total = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    if total is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, width = int(total[-1]), len(total) - 1
    near = np.rint(total[:-1] / n)
    offset = summed(rows, lambda x: (x - near).sum(axis=0)) / n
    trace = float(summed(rows, lambda x: (((x - near) - offset) ** 2).sum(keepdims=True))[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = (x - near) - offset
            return x.T @ (x @ block)
        return summed(rows, part).reshape(width, -1) / n

    variances, axes = leading_eigenpairs(product, width, components) if trace else (np.zeros(0), np.zeros((width, 0)))
    real = variances > 1e-12 * trace
    return Whitening(n, near, offset, axes[:, real], variances[real], trace)


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """The largest absolute entry of the whitened rows' covariance less the identity, measured on all rows."""
    k = len(fitted.variances)
    if not k:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        z = fitted.project(x)
        return np.append((z.T @ z).ravel(), z.sum(axis=0))

    sums = summed(rows, part) / fitted.rows
    return float(np.abs(sums[:k * k].reshape(k, k) - np.outer(sums[k * k:], sums[k * k:]) - np.eye(k)).max())


def whitened_rows(rows: DataFrame, fitted: Whitening, keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """One row per row of ``rows`` and component: the ``keep`` columns, ``component``, ``whitened``, ``explained``, ``identity_error``."""
    error, k = identity_error(rows, fitted), len(fitted.variances)
    explained = fitted.variances / fitted.total

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n:
                again = pa.array(np.repeat(np.arange(n), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(again) for i in range(len(keep))]
                    + [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                       pa.array(fitted.project(matrix(batch.column(len(keep)))).ravel()),
                       pa.array(np.tile(explained, n)), pa.array(np.full(n * k, error))],
                    names=[*keep, "component", "whitened", "explained", "identity_error"])

    kinds = dict(rows.dtypes)
    kept = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    return rows.select(*keep, "x").mapInArrow(
        run, f"{kept}component int, whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: the vector's key, ``component``, ``whitened``, ``explained``, ``identity_error``.

    Components count from 1 by falling variance; their signs are arbitrary, but
    the same for all rows. ``explained`` is a component's share of the whole
    variance. Vectors that are NULL, empty, of an unusual length or hold a NULL
    or a value that is not finite are left out. Equal vectors count as often as
    they occur. A table without any variance gives no rows. Other columns of
    ``vectors`` are ignored.
    """
    rows = stored(usable_vectors(vectors, key, vector), "vectors")
    return whitened_rows(rows, fit_whitening(rows, components)).withColumnRenamed("key", key)
