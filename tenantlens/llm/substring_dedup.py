"""Removal of passages that an earlier document already holds.

Every run of ``window`` words is looked up by its hash among all documents, which are
exchanged between blocks. A run that a document of smaller id holds, or a lower block,
is repeated; overlapping repeated runs make one span, so a passage that goes on in
another document stays covered.

Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.blocks import BLOCK_BYTES, finish, in_blocks, merge, summarise
from tenantlens.llm.textbytes import buffer_of, distinct, find_words, hash_windows, hash_words

WINDOW = 13
NO_ID = np.iinfo(np.int64).max

SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:int,end:int>>, kept_text string"
DIGEST = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"


def _known_elsewhere(keys: np.ndarray, block: np.ndarray, _) -> np.ndarray:
    """Whether a lower block holds the key too."""
    return np.concatenate([[False], keys[1:] == keys[:-1]])[:len(keys)]


def _parse(window: int, digest: bool):
    def parse(block: pa.Table, known: np.ndarray) -> pa.Table:
        words = find_words(block["text"])
        ids = block["doc_id"].to_numpy() if not block["doc_id"].null_count else block["doc_id"].fill_null(NO_ID).to_numpy()
        hashes, at = hash_windows(hash_words(words), words.row, window)
        _, key = np.unique(hashes, return_inverse=True)
        owner = ids[words.row[at]]
        smallest = np.full(len(known), NO_ID)
        np.minimum.at(smallest, key, owner)
        repeated = at[(known[key] > 0) | (smallest[key] < owner)]
        # A span covers the window of each of its matches.
        edges = np.zeros(len(words.row) + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + window, -1)
        removed = np.cumsum(edges[:-1]) > 0
        n_words = words.per_row()
        n_removed = np.bincount(words.row[removed], minlength=words.rows)
        first = np.concatenate([[0], np.cumsum(n_words)])
        data, offsets = buffer_of(block["text"])
        data = data.tobytes()
        kept, spans = [], []
        for i in range(words.rows):
            mine = removed[first[i]:first[i + 1]]
            text = data[offsets[i]:offsets[i + 1]].split()
            text = b" ".join(compress(text, ~mine) if n_removed[i] else text)
            kept.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
            if not digest:
                turns = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
        out = {"doc_id": block["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        if digest:
            return pa.table(out | {"kept_sha256": pa.array(kept, pa.string())})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table(out | {"spans": pa.array(spans, kind), "kept_text": pa.array(kept, pa.string())})

    return parse


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, digest: bool = False,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its words, the words removed, the spans they form
    (word positions, end exclusive) and the text that is left, joined by single
    spaces; with ``digest`` the SHA-256 of that text in place of spans and text.

    A word goes if ``window`` consecutive words around it also stand in a document
    with a smaller id. Documents are judged as given, so of a passage the document
    with the smallest id keeps its copy. Null and empty texts have no words; rows
    that share an id do not remove each other's words; rows without an id count as
    having the largest. Other columns are ignored.
    """
    def keys_of(block: pa.Table):
        words = find_words(block["text"])
        return distinct(hash_windows(hash_words(words), words.row, window)[0]), None

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocked, n = in_blocks(docs, "doc_id", "text", block_bytes)
    answers = merge(summarise(blocked, n, keys_of), _known_elsewhere)
    return finish(blocked, answers, DIGEST if digest else SCHEMA, _parse(window, digest))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 13 words or more repeated across ``documents``, removed."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"), digest=True)
