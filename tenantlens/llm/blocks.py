"""Corpus-wide facts about hashed keys, exchanged between blocks of documents.

Some jobs need to know, for each key of a document (a word, a run of words),
something about that key in the whole corpus. One row per key and document
would outgrow the text itself. Here documents are grouped into blocks of a few
megabytes, a block sends each distinct key once, and gets one answer per key:

1. ``in_blocks`` deals documents to blocks by ranges of their id;
2. ``summarise`` lists each block's distinct keys, cut into buckets by key range;
3. ``merge`` sees one bucket of all blocks and answers every block's keys;
4. ``finish`` hands each block its documents and its answers.

A key that occurs in most documents costs one entry per block, so no task gets
more than its share. Keys are sorted and sent as differences, about six bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from tenantlens.llm.textbytes import distinct

BLOCK_BYTES = 8_000_000

SUMMARY = "bucket int, block int, keys binary, counts binary"
ANSWER = "block int, bucket int, answers binary"


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: the high bytes of small values become runs of zeros,
    which the shuffle's compression removes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Adds ``block``, a range of ids holding about ``block_bytes`` of text, and
    returns the number of blocks. Equal ids share a block, lower blocks hold lower
    ids, rows without an id come last."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    at = F.col(id_col).cast("double")
    cuts = docs.select(at.alias("at")).approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    numbered = docs.withColumn("block_at", F.coalesce(at, F.lit(math.inf)))
    if len(splits) > 2:
        numbered = Bucketizer(splits=splits, inputCol="block_at", outputCol="block").transform(numbered)
        numbered = numbered.withColumn("block", F.col("block").cast("int"))
    else:
        numbered = numbered.withColumn("block", F.lit(0))
    return numbered.drop("block_at"), len(splits) - 1


def summarise(blocked: DataFrame, n_buckets: int,
              keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """``keys_of`` gives a block's distinct keys, sorted, and a count for each (or none)."""
    edges = np.array([(i << 64) // n_buckets for i in range(1, n_buckets)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        keys, counts = keys_of(block)
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        steps = np.diff(keys, prepend=np.uint64(0))
        steps[[p.start for p in parts if p.start < p.stop]] = keys[[p.start for p in parts if p.start < p.stop]]
        return pa.table({
            "bucket": pa.array(range(n_buckets), pa.int32()),
            "block": pa.array([number] * n_buckets, pa.int32()),
            "keys": pa.array([pack(steps[p]) for p in parts], pa.binary()),
            "counts": pa.array([pack(counts[p]) if counts is not None else b"" for p in parts], pa.binary()),
        })

    return blocked.groupBy("block").applyInArrow(run, SUMMARY)


def totals(summaries: DataFrame, below: int = 1 << 64) -> tuple[int, int]:
    """The sum of all counts, and the number of different keys that have one, of the keys
    smaller than ``below``."""
    def run(bucket: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in bucket["keys"]])
        counts = np.where(keys <= np.uint64(below - 1), np.concatenate([unpack(x.as_py()) for x in bucket["counts"]]), np.uint64(0))
        return pa.table({"total": [int(counts.sum())], "different": [len(distinct(keys[counts > 0]))]})

    found = summaries.groupBy("bucket").applyInArrow(run, "total bigint, different bigint").agg(F.sum("total"), F.sum("different")).first()
    return found[0] or 0, found[1] or 0


def summed(keys: np.ndarray, _: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For ``merge``: the sum of a key's counts over all blocks."""
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return np.repeat(np.add.reduceat(counts, new), np.diff(new, append=len(keys))) if len(keys) else counts


def merge(summaries: DataFrame, combine: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``combine(keys, block, counts)`` gets all entries of one key range, ordered by
    key, then block, and returns an integer answer for each."""

    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        parts = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in bucket["keys"]]
        counts = [unpack(x.as_py()) for x in bucket["counts"]]
        sizes = [len(x) for x in parts]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        block = np.repeat(np.arange(len(parts)), sizes)[order]
        counts = np.concatenate(counts)
        found = combine(keys[order], block, counts[order] if len(counts) else counts)
        answers = np.empty(len(keys), np.uint64)
        answers[order] = found
        return pa.table({
            "block": bucket["block"], "bucket": bucket["bucket"],
            "answers": pa.array([pack(x) for x in np.split(answers, np.cumsum(sizes)[:-1])], pa.binary()),
        })

    return summaries.groupBy("bucket").applyInArrow(run, ANSWER)


def finish(blocked: DataFrame, answers: DataFrame, schema: str,
           result_of: Callable[[pa.Table, np.ndarray], pa.Table]) -> DataFrame:
    """``result_of`` gets a block's rows and the answers to its keys, in the order of ``summarise``."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")
        return result_of(block, np.concatenate([unpack(x.as_py()) for x in found["answers"]]))

    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
