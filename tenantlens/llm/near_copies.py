"""Near copies of documents by Order MinHash.

A document's runs of five words, numbered where a run repeats, are ranked by a
random order; the ``LENGTH`` lowest, put back in text order, make one sketch. Two
documents share a sketch if they share these runs in the same order, so sketches
follow edit similarity, not only common content. Documents that share a sketch are
aligned word by word within a band, and linked if at most a fifth of the longer
one's words differ.

Exact copies are one document here. The document of smallest id leads its bucket of equal
sketches. Every document is first aligned to the leader that it shares most sketches with,
and what this connects to further leaders by one member, so most members of a large group
cost one alignment. Then all documents that share a bucket and are not yet connected
are aligned to each other, in blocks of bounded size. What remains apart has been
compared.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.components import components, settled
from tenantlens.llm.textbytes import Words, distinct, find_words, hash_windows, hash_words, mix, slices

RUN = 5  # words
LENGTH = 2
SKETCHES = 64  # nine in ten copies with a fifth of their words replaced share at least one
SIMILARITY = 0.8
BLOCK_DOCUMENTS, BLOCK_WORDS = 256, 1_000_000  # of one bucket that a task holds twice at most
BAG = 512  # counters that bound how many words two documents share


def sketches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's words, and its sketches (zero for texts without words)."""
    hashed = hash_words(words)
    runs, at = hash_windows(hashed, words.row, RUN)
    row = words.row[at]
    order = np.lexsort((runs, row))
    same = np.concatenate([[False], (runs[order][1:] == runs[order][:-1]) & (row[order][1:] == row[order][:-1])])[:len(order)]
    index = np.arange(len(order))
    number = np.empty(len(order), np.uint64)
    number[order] = index - np.maximum.accumulate(np.where(same, 0, index)) if len(order) else 0
    runs = mix(runs + number)
    counts, n_words = np.bincount(row, minlength=words.rows), words.per_row()
    first, first_word = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(n_words)])
    factors = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    whole, out = np.zeros(words.rows, np.uint64), np.zeros((words.rows, SKETCHES), np.uint64)
    places = mix(np.arange(1, int(n_words.max(initial=0)) + 1, dtype=np.uint64))
    for i in np.flatnonzero(n_words):
        mine = hashed[first_word[i]:first_word[i + 1]]
        whole[i] = np.sum(mix(mine + places[:len(mine)]))
        own = runs[first[i]:first[i + 1]]
        if len(own) <= LENGTH:  # too short to choose from
            out[i] = whole[i] if not len(own) else np.sum(own * places[:len(own)])
            continue
        ranked = own * factors[:, None]
        low = np.sort(np.argpartition(ranked, LENGTH - 1, axis=1)[:, :LENGTH], axis=1)
        out[i] = (own[low] * places[:LENGTH]).sum(axis=1)
    return whole, np.where(out > 0, mix(out), np.uint64(0))


def aligned(a: list[int], b: list[int], similarity: float = SIMILARITY) -> bool:
    """Whether two word lists differ by at most ``1 - similarity`` of the longer one in
    inserted, deleted and replaced words.

    One column of the alignment at a time, its cells held as bits of an integer. Only
    words up to the allowed number of places apart may match: no alignment within the
    limit leaves that band.
    """
    longest = max(len(a), len(b))
    allowed = int((1 - similarity) * longest + 1e-9)
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if max(len(a), len(b)) <= allowed:
        return True
    if abs(len(a) - len(b)) > allowed or max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > allowed:
        return False
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, len(a) - 1
    band = (1 << 2 * allowed + 1) - 1
    rises, falls, edits = full, 0, len(a)
    for j, word in enumerate(b):
        match = where.get(word, 0) & (band << j - allowed if j >= allowed else band >> allowed - j)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        right_up, right_down = falls | (full & ~(diagonal | rises)), rises & diagonal
        edits += (right_up >> top & 1) - (right_down >> top & 1)
        if edits - (len(b) - 1 - j) > allowed:
            return False
        right_up, right_down = right_up << 1 | 1, right_down << 1
        rises = full & (right_down | ~(diagonal | right_up))
        falls = full & right_up & diagonal
    return edits <= allowed


def _sketch_rows(batches):
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            whole, found = sketches(words)
            yield pa.record_batch({"doc_id": part["doc_id"], "whole": pa.array(whole.view(np.int64)), "n_words": pa.array(words.per_row(), pa.int64()),
                                   "sketches": pa.array(list(found.view(np.int64)), pa.list_(pa.int64()))})


def _word_rows(batches):
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            hashed = (hash_words(words) >> np.uint64(32)).astype(np.uint32)
            cuts = np.cumsum(words.per_row())[:-1]
            yield pa.record_batch({"doc_id": part["doc_id"], "words": pa.array([x.tobytes() for x in np.split(hashed, cuts)], pa.binary())})


def _compare(similarity: float):
    def run(batches):
        for batch in batches:
            pairs = zip(batch["words"], batch["leader_words"])
            same = [aligned(*(np.frombuffer(x.as_py(), np.uint32).tolist() for x in pair), similarity) for pair in pairs]
            yield pa.record_batch({"doc_id": batch["doc_id"], "leader": batch["leader"], "linked": pa.array(same, pa.bool_())})
    return run


def _connect(similarity: float):
    """Aligns the documents of a block that no link connects yet, and returns the links
    found. In a block of two parts, only documents of different parts are compared; a
    pair is compared in the first bucket that it shares."""
    def run(block: pa.Table) -> pa.Table:
        at, across = block["at"][0].as_py(), block["low"][0].as_py() != block["high"][0].as_py()
        ids, part = block["doc_id"].to_numpy(), block["part"].to_numpy()
        group = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        words = [np.frombuffer(x.as_py(), np.uint32) for x in block["words"]]
        earlier = np.array(block["sketches"].to_pylist(), np.int64)[:, :at]
        size = np.array([len(x) for x in words])
        bags = np.stack([np.bincount(x % BAG, minlength=BAG) for x in words]).astype(np.int32)
        waiting, found = np.ones(len(ids), bool), []
        # Shortest first: texts with additions of their own are closest to the plain one.
        for i in np.argsort(size, kind="stable"):
            waiting[i] = False
            others = np.flatnonzero(waiting & (group != group[i]) & ((part != part[i]) | (not across)))
            others = others[~(earlier[others] == earlier[i]).any(axis=1)]
            longest = np.maximum(size[others], size[i])
            others = others[longest - np.minimum(bags[others], bags[i]).sum(axis=1) <= (1 - similarity) * longest + 1e-9]
            for j in others:
                if group[j] != group[i] and aligned(words[i].tolist(), words[j].tolist(), similarity):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _blocks(buckets: DataFrame) -> DataFrame:
    """Deals the members of buckets with several components to blocks, so that each pair
    of different components meets in one. Members of a large bucket's main component
    only meet the others."""
    bucket = ["at", "bucket"]
    held = buckets.groupBy(*bucket, "component").agg(F.count("*").alias("n"), F.sum("n_words").alias("w"))
    held = (held.groupBy(bucket).agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("w").alias("w"), F.max(F.struct("n", "w", "component")).alias("main"))
            .filter("components > 1"))
    parts = lambda n, w: F.greatest(F.ceil(n / BLOCK_DOCUMENTS), F.ceil(w / BLOCK_WORDS))
    n, w, main = F.col("n"), F.col("w"), F.col("main")
    large = parts(n, w) > 1
    held = held.select(*bucket, F.when(large, main["component"]).alias("main"), F.when(large, parts(main["n"], main["w"])).otherwise(0).alias("main_parts"),
                       F.when(large, parts(n - main["n"], w - main["w"])).otherwise(1).alias("parts"))
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    dealt = F.xxhash64("doc_id")
    part = F.when(in_main, F.col("parts") + F.pmod(dealt, "main_parts")).otherwise(F.pmod(dealt, "parts"))
    last = F.when(in_main, F.col("parts")).otherwise(F.col("parts") + F.col("main_parts")) - 1
    return buckets.join(held, bucket).select("doc_id", "component", *bucket, part.alias("part"), last.alias("last"))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, the smallest id reachable by
    links between near copies, and ``kept``, whether that is the document itself.

    Texts of equal words are copies whatever their white space. Null texts and texts
    without words are nobody's copies; texts under five words only match equal ones.
    Rows with the same id share a class; rows without id have none and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = settled(texts.mapInArrow(_sketch_rows, "doc_id bigint, whole bigint, n_words bigint, sketches array<bigint>"))
    full = sketched.filter("doc_id is not null and n_words > 0")
    copies = full.groupBy("whole", "n_words").agg(F.min("doc_id").alias("copy_of"))
    members = full.join(copies, ["whole", "n_words"]).select("doc_id", "copy_of")
    alone = full.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # Bucket rows are many, one for each sketch, so they don't carry the sketches along.
    buckets = alone.select("doc_id", "n_words", F.posexplode("sketches").alias("at", "bucket"))
    leaders = buckets.groupBy("at", "bucket").agg(F.min(F.struct("doc_id", "n_words")).alias("first"), F.count("*").alias("size")).filter("size > 1")
    met = settled(buckets.join(leaders, ["at", "bucket"])
                  .select("doc_id", "n_words", "at", "bucket", F.col("first.doc_id").alias("leader"), F.col("first.n_words").alias("leader_words")))
    # Only documents that share a sketch are ever aligned.
    sequences = settled(texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_word_rows, "doc_id bigint, words binary"))
    def align(pairs: DataFrame) -> DataFrame:
        return settled(pairs.join(sequences, "doc_id")
                       .join(sequences.select(F.col("doc_id").alias("leader"), F.col("words").alias("leader_words")), "leader")
                       .select("doc_id", "leader", "words", "leader_words")
                       .mapInArrow(_compare(similarity), "doc_id bigint, leader bigint, linked boolean")
                       .filter("linked").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))

    led = settled(met.filter(F.col("doc_id") != F.col("leader")).filter(F.least("n_words", "leader_words") >= similarity * F.greatest("n_words", "leader_words"))
                  .groupBy("doc_id", "leader").count())
    likely = F.struct(F.col("count"), -F.col("leader"))  # who shares most sketches
    links = align(led.groupBy("doc_id").agg(F.max_by("leader", likely).alias("leader")))
    joined = components(links).withColumnRenamed("id", "doc_id")
    # Leaders of a group's buckets may still be apart: each group asks another's leader once.
    of_leader = joined.select(F.col("doc_id").alias("leader"), F.col("component").alias("leads"))
    still = (led.join(joined, "doc_id", "left").join(of_leader, "leader", "left")
             .withColumns({"component": F.coalesce("component", "doc_id"), "leads": F.coalesce("leads", "leader")}).filter("component <> leads"))
    links = links.unionByName(align(still.groupBy("component", "leader").agg(F.max_by("doc_id", F.struct("count", "doc_id")).alias("doc_id")).select("doc_id", "leader")))
    # Who isn't like these leaders may be like another document.
    joined = components(links).withColumnRenamed("id", "doc_id")
    apart = settled(_blocks(met.join(joined, "doc_id", "left").select("doc_id", "n_words", "at", "bucket", F.coalesce("component", "doc_id").alias("component"))))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    more = settled(apart.join(sequences, "doc_id").join(alone.select("doc_id", "sketches"), "doc_id")
                   .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
                   .select("doc_id", "component", "at", "bucket", "part", low.alias("low"), high.alias("high"), "words", "sketches")
                   .groupBy("at", "bucket", "low", "high").applyInArrow(_connect(similarity), "a bigint, b bigint"))
    tied = members.filter("doc_id <> copy_of").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b")).unionByName(links).unionByName(more)
    found = components(tied).withColumnRenamed("id", "doc_id")
    class_id = F.coalesce("component", "doc_id")
    return (sketched.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", class_id.alias("class_id"), F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept")))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document, that of smallest id, of each class of near copies."""
    copies = near_copy_classes(docs, similarity).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of near copies among all ``documents``."""
    return near_copy_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
