"""Passages that repeat themselves: the same words over and over, found as runs.

A run is a longest stretch of words in which each word equals the one ``period`` words
before. Scraped menus, broken generators and copy loops leave such stretches.

A suffix array with longest common prefixes (LCP) lists all repeated word sequences of a
text as intervals. If a sequence of an interval is followed by itself, and by another word
after that, it ends a run. To find these places, every suffix of all but the largest child
of an interval asks through the inverse suffix array whether the suffix one depth further
on, or back, lies in the same interval; so a word is asked O(log n) times. Moving such a
double sequence left as long as it stays one gives the whole run.

All texts of a batch share one suffix array, kept apart by marks that occur once. Ranks of
all word sequences of length 1, 2, 4, ... serve to sort the suffixes and to compare them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tenantlens.llm.textbytes import buffer_of, find_words, hash_windows, hash_words, mix, slices

MIN_LENGTH = 24
MIN_REPEATS = 3

RUN = "struct<start:bigint,length:bigint,period:bigint>"
SCHEMA = f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed_text string"


def ranks_by_length(symbols: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4, ...: the rank of the sequence of that length at each position,
    equal for equal sequences, until all differ. The last symbol must occur once."""
    order = np.argsort(symbols, kind="stable")
    sorted_ = symbols[order]
    first = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
    rank = np.empty(len(symbols), np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(symbols)), 0))
    levels, size = [rank], 1
    open_ = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    while len(open_):
        # Only positions that still share their rank are sorted on.
        key = rank[open_].astype(np.int64) << 32 | rank[np.minimum(open_ + size, len(rank) - 1)]
        order = np.argsort(key, kind="stable")
        key, open_ = key[order], open_[order]
        group = key >> 32
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        at = np.arange(len(key))
        slot = group + at - np.maximum.accumulate(np.where(new_group, at, 0))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[open_] = np.maximum.accumulate(np.where(new, slot, 0))
        levels.append(rank)
        alone = new & np.concatenate([new[1:], [True]])
        open_, size = np.sort(open_[~alone]), size * 2
    return levels


def _common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        found += (levels[k][a + found] == levels[k][b + found]).astype(np.int64) << k
    return found


def _last_below(values: np.ndarray, strict: bool) -> np.ndarray:
    """For each entry after the first, the last earlier one that is smaller (or no larger)."""
    least = [values]
    while 1 << len(least) < len(values):
        half = 1 << len(least) - 1
        wider = least[-1].copy()
        np.minimum(wider[half:], least[-1][:-half], out=wider[half:])
        least.append(wider)
    at = np.arange(len(values)) - 1
    at[0] = 0
    for k in range(len(least) - 1, -1, -1):
        lowest = least[k][at]
        at -= np.where((at >= 1 << k) & (lowest >= values if strict else lowest > values), 1 << k, 0)
    return at


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run of at least ``min_length`` symbols and
    ``min_repeats`` periods (2 or more), by start, then period. The last symbol must occur once."""
    levels = ranks_by_length(symbols)
    n, place = len(symbols), levels[-1]
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    depth = np.full(n + 1, -1, np.int64)
    depth[1:n] = _common_prefixes(levels, suffix[:-1], suffix[1:])

    # Each border between neighbours belongs to the interval of sequences that they share.
    low, previous = _last_below(depth, True), _last_below(depth, False)
    high = n - _last_below(depth[::-1], True)[::-1]
    border = np.flatnonzero(depth > 0)
    last = border[depth[np.minimum(n - _last_below(depth[::-1], False)[::-1], n)[border]] < depth[border]]
    owner = np.concatenate([border, last])
    begin, end = np.concatenate([previous[border], last]), np.concatenate([border, high[last]])
    order = np.lexsort((end - begin, high[owner], low[owner]))
    owner, begin, end = owner[order], begin[order], end[order]
    interval = low[owner] * (n + 1) + high[owner]
    small = np.concatenate([interval[1:] == interval[:-1], [False]]) if len(owner) else np.zeros(0, bool)
    owner, begin, end = owner[small], begin[small], end[small]

    size = end - begin
    child = np.repeat(np.arange(len(size)), size)
    at = suffix[np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size) + begin[child]]
    length = depth[owner][child]
    found = []
    for other, start in ((at + length, at), (at - length, at - length)):
        inside = (other >= 0) & (other < n)
        rank = place[np.where(inside, other, 0)]
        inside &= (rank >= low[owner][child]) & (rank < high[owner][child]) & ((rank < begin[child]) | (rank >= end[child]))
        found.append((start[inside], length[inside]))
    start, period = (np.concatenate(x) for x in zip(*found))

    stop = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        earlier = start - (1 << k)
        same = earlier >= 0
        same &= levels[k][np.maximum(earlier, 0)] == levels[k][np.maximum(earlier, 0) + period]
        start = np.where(same, earlier, start)
    # A run also shows with multiples of its period, at the same place.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    good = np.concatenate([[True], (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])])[:len(start)]
    good &= (stop - start >= min_length) & (stop - start >= min_repeats * period)
    start, stop, period = start[good], stop[good], period[good]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _rows_with_repeats(hashes: np.ndarray, row: np.ndarray, rows: int, min_length: int, min_repeats: float) -> np.ndarray:
    """Rows in which some sequence as long as a run less its period occurs twice; no others hold runs."""
    size = int(np.ceil(min_length * (1 - 1 / min_repeats) - 1e-9))
    keys, at = hash_windows(hashes, row, size)
    keys = keys ^ mix(row[at].astype(np.uint64))
    order = np.argsort(keys)
    twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found = np.zeros(rows, bool)
    found[row[at[order[twice]]]] = True
    return found


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: float = MIN_REPEATS) -> DataFrame:
    """One row per document: its words, its runs of at least ``min_length`` words and
    ``min_repeats`` periods (``start`` is a word's number from 0), ordered by start, then
    period, and its text without the repeats: of each run the first period stays, and the
    kept words are joined by single blanks.

    Null and empty texts have no words and no runs. Repeated rows and ids give a row each,
    other columns are ignored. Words are compared by 64-bit hashes of their bytes."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            words = find_words(batch["text"])
            hashes = hash_words(words)
            n_words = words.per_row()
            first = np.concatenate([[0], np.cumsum(n_words)])
            runs, repeated = [[] for _ in range(words.rows)], np.zeros(len(hashes) + 1, np.int32)
            chosen = _rows_with_repeats(hashes, words.row, words.rows, min_length, min_repeats)
            if chosen.any():
                position = np.flatnonzero(chosen[words.row])
                _, symbols = np.unique(hashes[position], return_inverse=True)
                ends = np.cumsum(n_words[chosen])
                # A mark of its own after each text, and where each symbol came from.
                symbols = np.insert(symbols, ends, len(symbols) + np.arange(len(ends)))
                position = np.insert(position, ends, first[1:][chosen])
                start, stop, period = find_runs(symbols, min_length, min_repeats)
                np.add.at(repeated, position[start] + period, 1)
                np.add.at(repeated, position[start] + stop - start, -1)
                row = words.row[position[start]]
                for r, s, length, p in zip(row, position[start] - first[row], stop - start, period):
                    runs[r].append({"start": int(s), "length": int(length), "period": int(p)})
            keep = np.cumsum(repeated[:-1]) == 0
            data, offsets = buffer_of(batch["text"])
            data = data.tobytes()
            texts = []
            for i in range(words.rows):
                own = data[offsets[i]:offsets[i + 1]].split()
                texts.append(b" ".join(compress(own, keep[first[i]:first[i + 1]]) if runs[i] else own).decode())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                                   "runs": pa.array(runs, kind), "collapsed_text": pa.array(texts, pa.string())})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, SCHEMA)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats of its period (ties: smallest start, then period), or NULL."""
    def order(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"]))).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the strongest of them with its repeats
    in thousandths (``exponent_milli``), and SHA-256 digests of the list of runs and of the
    text without repeats, to compare corpora without moving texts."""
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
