"""Whitened embeddings: uncorrelated leading components of equal variance.

Embeddings crowd along a few directions, which makes unlike texts look alike. Their
covariance is added up in tasks, its leading eigenvectors are found where the job is
started, and every vector is projected on them, each component divided by its deviation.

Vectors are read on a grid of ``1 / STEPS``. Sums over the grid are whole numbers and
exact, so the result depends on neither the order nor the number of tasks. Each different
grid point counts once, however many copies it has.

The eigenvectors come from Householder reflections to tridiagonal form, bisection with
Sturm counts for the eigenvalues and inverse iteration for the vectors, which are made
orthogonal within clusters of close eigenvalues.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.session import materialize

COMPONENTS = 4
STEPS = 256
CLUSTER = 1e-3  # of the matrix's norm: eigenvalues this close share a cluster

SCHEMA = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a symmetric matrix after reflections, and these."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            block = a[k + 1:, k + 1:]
            p = block @ v
            p -= v * (v @ p)
            block -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """By bisection: the pivots of a shifted matrix have as many negative signs as there are
    eigenvalues below the shift (Sturm)."""
    around = np.abs(np.concatenate([side, [0]])) + np.abs(np.concatenate([[0], side]))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and including the one sought
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.concatenate([[0], side])):
            pivot = d - middle - e * e / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solves the shifted tridiagonal system by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 4))  # three entries from the pivot on, and the right side
    current = [diagonal[0] - shift, side[0] if n > 1 else 0.0, 0.0, right[0]]
    for i in range(n - 1):
        below = [side[i], diagonal[i + 1] - shift, side[i + 1] if i + 2 < n else 0.0, right[i + 1]]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
        if abs(current[0]) < least:
            current[0] = least
        rows[i] = current
        factor = below[0] / current[0]
        current = [below[1] - factor * current[1], below[2] - factor * current[2], 0.0, below[3] - factor * current[3]]
    rows[-1] = current
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    out = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        out[i] = (rows[i, 3] - rows[i, 1] * out[i + 1] - rows[i, 2] * out[i + 2]) / rows[i, 0]
    return out[:n]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns."""
    diagonal, side, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    vectors, random = np.zeros((len(matrix), count)), np.random.default_rng(0)
    cluster = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * norm:
            cluster = k
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve(diagonal, side, values[k], x / np.linalg.norm(x), np.finfo(float).eps * norm or 1.0)
            for _ in range(2):  # once more, for what rounding left
                x /= np.linalg.norm(x)
                x -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in range(len(mirrors) - 1, -1, -1):
        v = mirrors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


def _added(rows: DataFrame, products) -> np.ndarray:
    """The sum over all rows of the matrices that ``products`` gives for blocks of them."""
    def part(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + products(_matrix(batch["x"]))
        if np.ndim(total):
            yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    def add(group: pa.Table) -> pa.Table:
        total = np.sort(_matrix(group["row"].combine_chunks()), axis=0).sum(axis=0)
        return pa.table({"i": group["i"][:1], "row": pa.array([total], pa.list_(pa.float64()))})

    schema = "i int, row array<double>"
    found = rows.mapInArrow(part, schema).groupBy("i").applyInArrow(add, schema).toArrow().sort_by("i")
    return _matrix(found["row"].combine_chunks())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's value on the component, less the mean, in units of its
    deviation. ``explained`` is the component's share of the total variance. ``deviation``
    is the squared distance from the mean, times the square of ``n``, the number of
    different vectors, and exact. ``identity_error`` says how far the covariance of the
    whitened vectors is from the identity. The lengths of the vectors decide the size of the
    matrix that is gathered: 8 MB for 1,024 entries.

    Vectors that are null or hold null or non-finite entries are left out, and so are those
    that differ in length from most others (ties: from the longest). Components without
    variance are left out; without two different vectors there are no rows. Repeated rows
    and ids give rows each; other columns are ignored."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(finite & (F.size(entries) > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * steps)).alias("x"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = vectors.sparkSession.createDataFrame([], SCHEMA)
    if common is None:
        return empty
    rows = rows.filter(F.size("x") == common["size"])
    fit = materialize(rows.select("x").distinct())
    n = fit.count()
    sums = _added(fit, lambda x: x.sum(axis=0, keepdims=True))[0]
    near = np.round(sums / n)  # products of distances from a whole number stay whole
    rest = sums / n - near
    covariance = _added(fit, lambda x: (x - near).T @ (x - near)) / n - np.outer(rest, rest)
    total = np.trace(covariance)
    values, axes = leading_eigenvectors(covariance, min(components, common["size"]))
    real = values > total * common["size"] * np.finfo(float).eps
    values, axes = values[real], axes[:, real]
    if not len(values):
        return empty
    project = axes / np.sqrt(values)
    white = _added(fit, lambda x: ((x - near - rest) @ project).T @ ((x - near - rest) @ project)) / n
    error = float(np.abs(white - np.eye(len(values))).max())
    whole_sums = [int(s) for s in sums]
    squares, explained, count = sum(s * s for s in whole_sums), values / total, len(values)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"])
            own, mixed = (x * x).sum(axis=1), x @ sums
            deviation = [n * n * int(a) - 2 * n * int(b) + squares for a, b in zip(own, mixed)]
            yield pa.record_batch({
                "vec_id": pa.array(np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(x) * count, n), pa.int64()),
                "deviation": pa.array([d for d in deviation for _ in range(count)], pa.decimal128(38, 0)),
                "whitened": pa.array(((x - near - rest) @ project).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(x) * count, error)),
            })

    return rows.mapInArrow(run, SCHEMA)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``embeddings`` on their four leading components; a ``deviation`` beyond 64 bits is null."""
    found = whitened_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
