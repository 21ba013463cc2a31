"""Document quality by co-training.

Two classifiers see different sides of a document: one its text, by hashed words
and word endings; the other its page, by language, source, size and layout. Each
round, either one labels the unlabelled documents it is surest of, and the other
learns from them. In the end both are calibrated on labelled documents neither was
fitted on, and their log-odds are combined to score all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.samples import Adam, held_out, labelled_sample, sigmoid
from tenantlens.llm.textbytes import Words, find_words, hash_ranges, lower, slices

FOLDS = 5
PER_CLASS = 1500  # labelled documents of each class to learn from, at most
UNLABELLED = 2500  # documents the classifiers may label for each other, at most
ROUNDS = 3
PER_ROUND = 200  # pseudo-labels of each class that a classifier hands over in a round
SURE = 0.95
HASH_BITS = 16
ENDING = 3  # bytes
SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int, text_score double, page_score double"


@dataclass
class Rows:
    """Sparse features: ``value`` of feature ``column`` in document ``row``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.rows)


def text_view(words: Words) -> Rows:
    """Shares of hashed words and word endings among a text's words."""
    data = lower(words.data)
    mask = np.uint64((1 << HASH_BITS) - 1)
    whole = hash_ranges(data, words.start, words.end) & mask
    ending = (hash_ranges(data, np.maximum(words.end - ENDING, words.start), words.end) + np.uint64(1)) & mask
    share = 1 / np.maximum(words.per_row(), 1)[words.row]
    return Rows(np.tile(words.row, 2), np.concatenate([whole, ending]).astype(np.int64), np.tile(share, 2), words.rows)


def page_view(part: pa.RecordBatch | pa.Table, words: Words) -> Rows:
    """Language and source, hashed, and the size and layout of the page in steps."""
    n = words.rows
    size = np.maximum(words.per_row(), 1)
    counts = lambda test: np.bincount(words.row, test, minlength=n) / size
    first = words.data[words.start] if len(words.start) else np.zeros(0, np.uint8)
    last = words.data[words.end - 1] if len(words.start) else np.zeros(0, np.uint8)
    letter = lambda x: ((x | 32) >= 97) & ((x | 32) <= 122) | (x >= 128)
    length = words.end - words.start
    facts = [np.log2(size), 10 * counts(~letter(last)), 10 * counts(~letter(first)), 10 * counts((first >= 65) & (first <= 90)),
             2 * np.log2(1 + np.bincount(words.row, length, minlength=n) / size), 10 * counts(length == 1)]
    columns = [(np.floor(x).astype(np.int64) + 1000 * (k + 1)) for k, x in enumerate(facts)]
    for k, name in enumerate(("lang", "source")):
        values = part[name].to_pylist()
        known = {v: int(hash_ranges(*_bytes(str(v)))[0] % np.uint64(1 << 15)) + 16000 for v in set(values)}
        columns.append(np.array([known[v] + k for v in values], np.int64))
    return Rows(np.tile(np.arange(n), len(columns)), np.concatenate(columns) % (1 << HASH_BITS), np.ones(n * len(columns)) / len(columns), n)


def _bytes(text: str):
    data = np.frombuffer(text.encode() or b" ", np.uint8)
    return data, np.array([0]), np.array([len(data)])


def fit(view: Rows, target: np.ndarray, weight: np.ndarray, theta: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression on the rows of positive ``weight``, going on from ``theta``;
    the last weight is the bias."""
    steps = 60 if theta is None else 25
    theta, adam = np.zeros((1 << HASH_BITS) + 1) if theta is None else theta.copy(), Adam((1 << HASH_BITS) + 1, 0.5)
    weight = weight / max(weight.sum(), 1e-9)
    for _ in range(steps):
        error = weight * (sigmoid(view.dot(theta[:-1]) + theta[-1]) - target)
        gradient = np.bincount(view.column, view.value * error[view.row], minlength=len(theta))
        gradient[-1] = error.sum()
        adam.move(theta, gradient + 1e-6 * theta)
        theta[:-1] = adam.shrunk(theta[:-1], 1e-5)
    return theta


def calibrate(logit: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a view's scores into log-odds of the labels."""
    line, adam = np.array([1.0, 0.0]), Adam(2, 0.05)
    for _ in range(200 if weight.sum() > 0 else 0):
        error = weight / weight.sum() * (sigmoid(line[0] * logit + line[1]) - target)
        adam.move(line, np.array([error @ logit + 1e-3 * (line[0] - 1), error.sum()]))
    return float(line[0]), float(line[1])


@dataclass
class Model:
    text: np.ndarray
    page: np.ndarray
    text_line: tuple[float, float]
    page_line: tuple[float, float]
    base: float

    def scores(self, part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by both views together, by the text, by the page."""
        words = find_words(part["text"])
        odds = [line[0] * (view.dot(theta[:-1]) + theta[-1]) + line[1] for view, theta, line in
                ((text_view(words), self.text, self.text_line), (page_view(part, words), self.page, self.page_line))]
        # Both views hold the share of good documents, which counts once.
        return sigmoid(odds[0] + odds[1] - self.base), sigmoid(odds[0]), sigmoid(odds[1])


def co_train(sample: pa.Table, weight_of: dict[int, float], rounds: int = ROUNDS) -> Model:
    """``sample`` holds labelled rows and, with a null ``label``, unlabelled ones."""
    label = sample["label"].fill_null(-1).to_numpy()
    given = label >= 0
    words = find_words(sample["text"])
    views = [text_view(words), page_view(sample, words)]
    true_weight = np.where(label == 1, weight_of[1], weight_of[0]) * given
    kept = given & (np.arange(len(label)) % 5 == 0)  # for calibration
    targets = [np.where(given, label, 0).astype(float) for _ in views]
    weights = [np.where(kept, 0.0, true_weight) for _ in views]
    typical = true_weight[given].min() if given.any() else 1.0
    thetas = [None, None]
    for turn in range(rounds + 1):
        thetas = [fit(v, t, w, theta) for v, t, w, theta in zip(views, targets, weights, thetas)]
        if turn == rounds:
            break
        for k, (view, theta) in enumerate(zip(views, thetas)):
            p = sigmoid(view.dot(theta[:-1]) + theta[-1])
            free = ~given & (weights[1 - k] == 0)
            for value, sure in ((1.0, p), (0.0, 1 - p)):
                best = np.flatnonzero(free & (sure >= SURE))
                best = best[np.argsort(-sure[best], kind="stable")][:PER_ROUND]
                targets[1 - k][best], weights[1 - k][best] = value, typical
    lines = [calibrate((v.dot(t[:-1]) + t[-1])[kept], np.maximum(label, 0)[kept].astype(float), true_weight[kept]) for v, t in zip(views, thetas)]
    good = np.clip(true_weight[label == 1].sum() / max(true_weight.sum(), 1e-9), 1e-3, 1 - 1e-3)
    return Model(*thetas, *lines, float(np.log(good / (1 - good))))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, per_class: int = PER_CLASS, unlabelled: int = UNLABELLED) -> Model:
    """Learns from ``labels.quality`` outside the held-out fold and from documents without label."""
    docs = docs.select("doc_id", "text", "lang", "source")
    labels = labels.filter(~held_out(folds))
    sample, weight_of = labelled_sample(docs, labels, "quality", per_class)
    free = docs.select("doc_id").filter(~held_out(folds)).join(labels.select("doc_id"), "doc_id", "left_anti") \
        .orderBy(F.xxhash64("doc_id")).limit(unlabelled).withColumn("quality", F.lit(0))
    more, _ = labelled_sample(docs, free, "quality", unlabelled)
    more = more.set_column(more.schema.get_field_index("label"), "label", pa.nulls(len(more), pa.int32()))
    names = ["doc_id", "text", "lang", "source", "label"]
    return co_train(pa.concat_tables([sample.select(names), more.select(names)], promote_options="permissive"), weight_of)


def score_quality(docs: DataFrame, model: Model, folds: int = FOLDS) -> DataFrame:
    """The probability that a document is of good quality. Missing language, source or
    text are values like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                score, text, page = shared.value.scores(part)
                yield pa.record_batch({"doc_id": part["doc_id"], "held_out": part["held_out"], "score": pa.array(score),
                                       "predicted": pa.array((score >= 0.5).astype(np.int32)), "text_score": pa.array(text), "page_score": pa.array(page)})

    string = lambda name: F.col(name).cast("string").alias(name)
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), string("text"), string("lang"), string("source"), held_out(folds).alias("held_out"))
            .mapInArrow(run, SCHEMA))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all ``documents`` with classifiers co-trained on ``labels.quality``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
