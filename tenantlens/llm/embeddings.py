"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors at random to eight dimensions and rounds them to the
E8 lattice, whose cells are the roundest there are in eight dimensions. A vector is
filed under its lattice point and looked up under that point and the neighbouring ones
closest to it. What meets in a cell is compared by 64 signs of random projections
first, then by exact cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.components import components
from tenantlens.llm.textbytes import mix
from tenantlens.session import materialize

COSINE = 0.95
TABLES = 8
PROBES = 12
SCALE = 0.9  # lattice units for a projected length of one
MOST_SIGNS = 22  # of 64 that may differ; vectors of cosine 0.95 differ in 6.5 on average


def _roots() -> np.ndarray:
    """The 240 shortest steps between points of the lattice."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, i], whole[row, j] = a, b
    signs = 1 - 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([whole, signs[signs.prod(axis=1) > 0] / 2])


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The closest E8 point to each row: integers of even sum, or all of them and a half."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.round(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(y - point)[odd].argmax(axis=1)
        point[odd, worst] += np.where(y[odd, worst] >= point[odd, worst], 1, -1)
        return point

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _cell_ids(points: np.ndarray, table: int) -> np.ndarray:
    whole = np.round(2 * points).astype(np.int64).view(np.uint64)
    out = np.full(whole.shape[:-1], table + 1, np.uint64)
    for k in range(8):
        out = mix(out + whole[..., k])
    return out.view(np.int64)


def _unit(column) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash_rows(batches):
    roots = _roots()
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            x, random = _unit(part["vector"]), np.random.default_rng(int(size))
            signs = np.packbits(x @ random.standard_normal((size, 64)) > 0, axis=1).view(np.int64).ravel()
            cells = []
            for table in range(TABLES):
                y = SCALE * (x @ random.standard_normal((size, 8)))
                own = nearest_points(y)
                near = np.argpartition(-(y - own) @ roots.T, PROBES, axis=1)[:, :PROBES]
                cells.append(_cell_ids(np.concatenate([own[:, None], own[:, None] + roots[near]], axis=1), table * 100_003 + int(size)))
            yield pa.record_batch({"id": part["id"], "signs": pa.array(signs), "cells": pa.array([list(c) for c in np.stack(cells, axis=1)], pa.list_(pa.list_(pa.int64())))})


def _cosine_rows(cosine: float):
    def run(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                close = (_unit(part["vector"]) * _unit(part["other"])).sum(axis=1) >= cosine
                yield part.select(["a", "b"]).filter(pa.array(close))
    return run


def embedding_classes(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Equal vectors are found by grouping and compared with others once. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing; vectors
    of different length are never alike. Repeated ids share their links."""
    rows = materialize(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter("vec_id is not null and size(vector) > 0").filter(finite & F.exists("vector", lambda x: x != 0))
    classes = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")))
    hashed = materialize(classes.select("id", "vector", "size").mapInArrow(_hash_rows, "id bigint, signs bigint, cells array<array<bigint>>"))
    tables = hashed.select("id", "signs", F.explode("cells").alias("cells"))
    filed = tables.select(F.col("id").alias("b"), F.col("signs").alias("other_signs"), F.col("cells")[0].alias("cell"))
    asked = tables.select(F.col("id").alias("a"), "signs", F.explode("cells").alias("cell"))
    met = (asked.join(filed, "cell").filter(F.col("a") != F.col("b"))
           .filter(F.bit_count(F.col("signs").bitwiseXOR(F.col("other_signs"))) <= MOST_SIGNS)
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = materialize(met.join(classes.select(F.col("id").alias("a"), "vector", "size"), "a")
                        .join(classes.select(F.col("id").alias("b"), F.col("vector").alias("other"), F.col("size").alias("other_size")), "b")
                        .filter("size = other_size").select("a", "b", "vector", "other", "size")
                        .mapInArrow(_cosine_rows(cosine), "a bigint, b bigint"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("near"))
    found = (classes.select("vector", "id", "copies").join(counts, "id", "left").join(components(links), "id", "left")
             .select("vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    return (linked.unionByName(alone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links among all ``embeddings`` of cosine 0.95 or more."""
    return embedding_classes(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
