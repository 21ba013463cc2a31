"""Toxic documents by multiple-instance learning.

Only whole documents carry labels, though most of a toxic document is harmless. A
sentence gets a probability from its words, and a document is toxic unless all of
its sentences are harmless (noisy-or): ``p = 1 - (1 - p1)(1 - p2)...``. Trained on
document labels alone, the sentence scores come to point at the offending ones.

A word counts by a hash of itself and of its first letters, so inflected forms of
a word share what was learnt of one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.samples import Adam, held_out, labelled_sample, sigmoid
from tenantlens.llm.textbytes import PUNCTUATION, SPACES, Words, distinct, find_words, hash_ranges, lower, slices

FOLDS = 5
PER_CLASS = 2000  # labelled documents of each class that the model is fitted on, at most
HASH_BITS = 18
PREFIXES = (4, 5, 6, 7, 8, 10)  # bytes
LONGEST_SENTENCE = 40  # words; longer ones are cut
STEPS = 100
SPARSITY = 2e-4  # pull of each weight to zero, so only telling words keep one
FEWEST_DOCUMENTS = 5  # in which a feature must occur to be learnt
SCHEMA = ("doc_id bigint, held_out boolean, score double, predicted int, "
          "offending array<struct<score:double,sentence:string>>")


def sentences(words: Words) -> np.ndarray:
    """The first word of each sentence; sentences end at . ! ? and line breaks."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    ends = np.isin(words.data, np.frombuffer(b".!?\n", np.uint8))
    before = np.cumsum(ends, dtype=np.int64)[words.start]
    new = np.concatenate([[True], (np.diff(before) > 0) | (np.diff(words.row) > 0)])
    first = np.flatnonzero(new)
    at = np.arange(len(new)) - np.repeat(first, np.diff(first, append=len(new)))
    return np.flatnonzero(at % LONGEST_SENTENCE == 0)


def word_features(words: Words) -> np.ndarray:
    """Hashed features of each word: itself and its beginnings."""
    mask = np.uint64((1 << HASH_BITS) - 1)
    data = lower(words.data)
    columns = [hash_ranges(data, words.start, words.end)]
    for size in PREFIXES:
        columns.append(hash_ranges(data, words.start, np.minimum(words.start + size, words.end)) + np.uint64(size))
    return np.stack([c & mask for c in columns], axis=1).astype(np.int32)


def read_words(column) -> Words:
    """The words of each text without punctuation; a word repeated in a row counts once."""
    words = find_words(column, SPACES + PUNCTUATION)
    hashed = hash_ranges(words.data, words.start, words.end)
    new = np.concatenate([[True], (np.diff(hashed) != 0) | (np.diff(words.row) > 0)])[:len(hashed)]
    return Words(words.data, words.start[new], words.end[new], words.row[new], words.rows)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[word_features(words)].sum(axis=1), starts) + self.bias


def documents_with(features: np.ndarray, word: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """In how many documents each feature occurs."""
    word, row = np.divmod(distinct(word * np.int64(rows) + row), rows)
    return np.bincount(distinct((features[word] * np.int64(rows) + row[:, None]).ravel()) // rows, minlength=1 << HASH_BITS)


def train(sample: pa.Table, weight_of: dict[int, float], steps: int = STEPS) -> Model:
    """Fits the sentence model to ``text`` and ``label`` of a sample. Each distinct word is
    featurised once; a step then costs a few passes over the sample's words."""
    words = read_words(sample["text"])
    starts = sentences(words)
    labels = sample["label"].to_numpy().astype(float)
    rate = np.array([weight_of[0], weight_of[1]])[labels.astype(int)]
    rate = rate / max(rate.sum(), 1)
    if not len(starts):
        return Model(np.zeros(1 << HASH_BITS, np.float32), -10.0)
    hashed = hash_ranges(lower(words.data), words.start, words.end)
    _, example, word = np.unique(hashed, return_index=True, return_inverse=True)
    order = np.argsort(example)
    features = np.empty((len(example), len(PREFIXES) + 1), np.int32)
    features[order] = word_features(Words(words.data, words.start[example[order]], words.end[example[order]], words.row[example[order]], words.rows))
    row = words.row[starts]
    sentence = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(word)))
    theta = np.zeros((1 << HASH_BITS) + 1)
    theta[-1] = -6.0
    learnt = np.append(documents_with(features, word, words.row, len(labels)) >= FEWEST_DOCUMENTS, True)
    adam = Adam(len(theta), 0.1)
    for _ in range(steps):
        z = np.add.reduceat(theta[features].sum(axis=1)[word], starts) + theta[-1]
        s = sigmoid(z)
        harmless = np.bincount(row, np.logaddexp(0, z), minlength=len(labels))
        p = np.clip(-np.expm1(-harmless), 1e-9, None)
        pull = rate * np.where(labels == 1, -(1 - p) / p, 1.0)
        g = pull[row] * s
        of_word = np.bincount(word, g[sentence], minlength=len(features))
        gradient = np.bincount(features.ravel(), np.repeat(of_word, features.shape[1]), minlength=len(theta))
        gradient[-1] = g.sum()
        adam.move(theta, np.where(learnt, gradient, 0.0))
        theta[:-1] = adam.shrunk(theta[:-1], SPARSITY)
    return Model(theta[:-1].astype(np.float32), float(theta[-1]))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that the model doesn't call toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = read_words(part["text"])
                starts = sentences(words)
                if len(starts):
                    harmless = np.bincount(words.row[starts], np.logaddexp(0, shared.value.sentence_logits(words, starts)), minlength=words.rows)
                    part = part.filter(pa.array(-np.expm1(-harmless) < 0.5))
                yield part

    return docs.mapInArrow(run, docs.schema)


def score_texts(docs: DataFrame, model: Model, folds: int = FOLDS) -> DataFrame:
    """Scores every document and lists its sentences of probability 0.5 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = read_words(part["text"])
                starts = sentences(words)
                harmless, found = np.zeros(words.rows), [[] for _ in range(words.rows)]
                if len(starts):
                    z = shared.value.sentence_logits(words, starts)
                    row = words.row[starts]
                    harmless = np.bincount(row, np.logaddexp(0, z), minlength=words.rows)
                    last = np.append(starts[1:], len(words.end)) - 1
                    for i in np.flatnonzero(z >= 0):
                        text = words.data[words.start[starts[i]]:words.end[last[i]]].tobytes().decode()
                        found[row[i]].append({"score": float(sigmoid(z[i])), "sentence": text})
                score = -np.expm1(-harmless)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "held_out": part["held_out"], "score": pa.array(score, pa.float64()),
                    "predicted": pa.array((score >= 0.5).astype(np.int32)),
                    "offending": pa.array(found, pa.list_(pa.struct([("score", pa.float64()), ("sentence", pa.string())])))})

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out(folds).alias("held_out"))
            .mapInArrow(run, SCHEMA))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, per_class: int = PER_CLASS) -> Model:
    """A model learnt from labels outside the held-out fold. Without labels of both
    classes it calls every document harmless."""
    sample, weight_of = labelled_sample(docs.select("doc_id", "text"), labels.filter(~held_out(folds)), "toxic", per_class)
    return train(sample, weight_of)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all ``documents`` with a model of ``labels.toxic``. Null and empty texts
    have no sentence and score 0."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_texts(docs, model)
