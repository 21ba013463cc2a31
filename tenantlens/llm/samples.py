"""Labelled training samples of bounded size, and what the small classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SAMPLE_BYTES = 12 << 20
LONGEST = 32  # a text gives at most this part of the sample's bytes in characters
STRETCHES = 16  # that a longer text gives


def held_out(folds: int, id_col: str = "doc_id") -> Column:
    """Whether a document is kept from all learning: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def shortened(text: str, characters: int) -> Column:
    """A longer text as ``STRETCHES`` stretches at even distances from its beginning to its
    end, a line each, with about ``characters`` in all."""
    length, size = F.char_length(text), max(1, characters // STRETCHES)
    starts = [F.floor((length - size) * i / (STRETCHES - 1)).cast("int") + 1 for i in range(STRETCHES)]
    return F.when(length > characters, F.concat_ws("\n", *(F.substring(text, start, F.lit(size)) for start in starts))).otherwise(F.col(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    sample_bytes: int = SAMPLE_BYTES) -> tuple[pa.Table, dict[int, float]]:
    """Up to ``per_class`` documents of label 0 and of label 1 in a random but fixed
    order, at most ``sample_bytes`` of text, and how many labels each sampled one stands for.

    Very long texts give stretches from all their parts, and the labels take turns, so that
    no text and no label uses up the room of the others."""
    marked = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    picked = [marked.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(per_class) for k in (0, 1)]
    chosen = picked[0].unionByName(picked[1])
    order = F.xxhash64("doc_id")
    sample = docs.join(F.broadcast(chosen), "doc_id").withColumn("text", shortened("text", max(1, sample_bytes // LONGEST)))
    turn = F.row_number().over(Window.partitionBy("label").orderBy(order))
    running = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy("_turn", "label").rowsBetween(Window.unboundedPreceding, 0))
    sample = sample.withColumn("_turn", turn).withColumn("_bytes", running).filter(F.col("_bytes") <= sample_bytes)
    sample = sample.orderBy(order).drop("_turn", "_bytes").toArrow()
    found = np.bincount(sample["label"].to_numpy(), minlength=2)
    return sample, {k: totals.get(k, 0) / max(found[k], 1) for k in (0, 1)}


class Adam:
    """Gradient steps with a rate of their own for each weight."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.rate, self.step = np.zeros(size), np.zeros(size), rate, 0

    def move(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        weights -= self.rate * self.mean / (1 - 0.9 ** self.step) / self._scale()

    def _scale(self) -> np.ndarray:
        return np.sqrt(self.square / (1 - 0.99 ** self.step)) + 1e-8

    def shrunk(self, weights: np.ndarray, pull: float) -> np.ndarray:
        """``weights`` (the first ones) moved towards zero by ``pull`` in their own step size."""
        return np.sign(weights) * np.maximum(np.abs(weights) - self.rate * pull / self._scale()[:len(weights)], 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
