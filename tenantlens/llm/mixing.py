"""Mixing of sources to target weights.

The words of each source are packed into blocks of ``block_words``. Every output
shard has the same number of slots; a multinomial draw says how many of them each
source fills. A source's slots are numbered through all shards and mapped to its
blocks by a pseudorandom permutation, once through all blocks before any repeats,
and slots and blocks are joined by the block's number.

All of it is DataFrame operations. A source of any size is packed in parallel:
its documents are grouped into parts by a hash, parts are placed one after
another, and documents within their part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tenantlens.session import materialize

BLOCK_WORDS = 128
SHARD_SLOTS = 1024
SLOTS_PER_TASK = 1 << 16
PART_WORDS = 1_000_000
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
WORD = r"[^\x20\x09-\x0D]+"
PERMUTATION_ROUNDS = 24


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``rank`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words by weight. No target exceeds ``most_repeats``
    times its source; what a capped source can't take is shared by weight among
    the rest. Sources are capped in order of their room, the words a unit of weight
    may take: the level of the rest is found where it no longer exceeds their room.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "rank")
    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (sizes
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(most_repeats))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(total_share) - capped)
                        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "rank", "level"))).over(everything)["level"])
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "room", "level"))


def permuted(i: Column, n: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``n - 1``, chosen by ``key``, sends ``i``.

    Each round pairs numbers that add up to a random sum and swaps a pair or not,
    by a bit that depends on the larger of the two (a swap-or-not shuffle)."""
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(key, r) - x, n)
        return F.when(F.pmod(F.xxhash64(key, r, F.greatest(x, other)), F.lit(2)) == 1, other).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(PERMUTATION_ROUNDS))), i.cast("bigint"), swap)


def draw_slots(targets: DataFrame, seed: int, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row for each slot of the mix: ``rank`` of its source, ``block``, ``shard``.

    The target of a source is a number of tickets, one for each block it may place.
    Each slot of a shard draws any of all tickets, so a shard's counts per source
    are multinomial. They are then scaled to bring each source to its target over
    all shards.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quotas = (targets.filter("target > 0")
              .withColumn("blocks", blocks)
              .withColumn("tickets", F.greatest(F.round(F.col("target") / F.col("source_size") * blocks), F.lit(1)).cast("bigint"))
              .withColumn("first", F.sum("tickets").over(Window.orderBy("rank")) - F.col("tickets"))
              .select("rank", "blocks", "tickets", "first"))
    total = quotas.agg(F.sum("tickets")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_slots))
    runs = quotas.select("rank", "first", "tickets", F.explode(F.sequence(F.lit(0), F.col("tickets") - 1, F.lit(shard_slots))).alias("at"))
    tickets = (runs.repartition("rank", "at")
               .select("rank", F.explode(F.sequence(F.col("first") + F.col("at"),
                                                    F.col("first") + F.least(F.col("at") + shard_slots, F.col("tickets")) - 1)).alias("ticket")))
    drawn = (targets.sparkSession.range(shards * shard_slots)
             .select((F.col("id") % shards).alias("shard"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("ticket"))
             .join(tickets.hint("merge"), "ticket").groupBy("rank", "shard").agg(F.count("*").alias("draws")))
    # A source so small that no slot drew it fills one shard.
    counts = quotas.join(drawn, "rank", "left").fillna({"shard": 0, "draws": 1})
    in_order = Window.partitionBy("rank").orderBy("shard")
    upto = F.sum("draws").over(in_order)
    share = lambda draws: F.floor(draws / F.sum("draws").over(Window.partitionBy("rank")) * F.col("tickets"))
    ranges = counts.select("rank", "blocks", "shard", share(upto - F.col("draws")).alias("low"), share(upto * F.lit(1.0)).alias("high"))
    # Few bytes but much arithmetic: the number of tasks follows the slots, not the bytes.
    spread = ranges.filter("high > low").repartition(max(1, total // SLOTS_PER_TASK), "rank", "shard")
    slots = spread.select("rank", "blocks", "shard", F.explode(F.sequence("low", F.col("high") - 1)).alias("slot"))
    return slots.select("rank", "shard", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"),
                                                  F.xxhash64(F.lit(seed), "rank")).alias("block"))


def pack(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Places each document in its source's row of words: adds ``rank``, ``source_size``,
    ``target`` and ``first``, the position of its first word."""
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    parts = max(1, math.ceil(total / PART_WORDS))
    sized = sized.withColumn("part", F.pmod(F.col("row_hash"), F.lit(parts)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
              .withColumn("part_first", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("part").alias("in_part"), "part_first", "rank", "source_size", "target"))
    within = Window.partitionBy("rank", "part").orderBy("row_hash")
    return (sized.join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .withColumn("first", F.col("part_first") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .drop("of", "part", "in_part", "part_first"))


def taken_pieces(packed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often the mix takes each piece of a document: one row per document and block
    that the mix takes (``rank``, ``first``, ``start`` and ``end`` word, ``times``)."""
    last = F.floor((F.col("first") + F.col("size") - 1) / block_words)
    pieces = (packed.filter("size > 0")
              .select("rank", "first", "size", F.explode(F.sequence(F.floor(F.col("first") / block_words), last)).alias("block")))
    times = slots.groupBy("rank", "block").agg(F.count("*").alias("times"))
    at = F.col("block") * block_words - F.col("first")
    return (pieces.join(times, ["rank", "block"])
            .select("rank", "first", F.greatest(at, F.lit(0)).alias("start"), F.least(at + block_words, F.col("size")).alias("end"), "times"))


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"),
                       _row_hash().alias("row_hash"))


def mix(docs: DataFrame, seed: int = 0, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
        most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draws a mix of all documents. Returns the packed documents (one row each), the
    slots of the output shards with the block each takes, and the pieces taken.

    A null or empty text has no words and nothing is taken of it; documents
    without a source form a source of their own; repeated rows are packed and taken
    like any others. The same rows and ``seed`` give the same mix. Sizes are written
    to the shared folder first, so texts are read once.
    """
    sized = materialize(_sized(docs))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, total_share, most_repeats))
    packed = pack(sized, targets)
    slots = draw_slots(targets, seed, block_words)
    return packed, slots, taken_pieces(packed, slots, block_words)


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    packed, _, pieces = mix(docs, **options)
    words = (F.col("end") - F.col("start")) * F.col("times")
    taken = pieces.groupBy("rank", "first").agg(F.sum(words).alias("taken"))
    # Documents without words share their place with the next one.
    empty = packed.filter("size = 0").withColumn("taken", F.lit(0).cast("bigint"))
    full = packed.filter("size > 0").join(taken, ["rank", "first"], "left").fillna({"taken": 0})
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return full.select(columns).unionByName(empty.select(columns))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, in the columns of ``docs``: each text holds the words
    taken of it in order, a passage taken twice standing twice. A document taken whole
    and once keeps its text as it is; documents of which nothing is taken are left out.
    """
    packed, _, pieces = mix(docs, **options)
    taken = (packed.filter("size > 0").join(pieces, ["rank", "first"])
             .groupBy("row_hash", "rank", "first", "size")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "times"))).alias("pieces"))
             .groupBy("row_hash").agg(F.collect_list(F.struct("size", "pieces")).alias("copies")))
    # Equal rows share a hash: one of them stands for all, and each gets its own pieces.
    rows = (docs.withColumn("row_hash", _row_hash()).join(taken, "row_hash").dropDuplicates(["row_hash"])
            .withColumn("copy", F.explode("copies")))
    whole = F.aggregate("copy.pieces", F.lit(0).cast("bigint"),
                        lambda n, p: n + F.when(p["times"] == 1, p["end"] - p["start"]).otherwise(0)) == F.col("copy.size")

    def joined(words: Column) -> Column:
        cut = lambda p: F.array_join(F.slice(words, (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")), " ")
        return F.array_join(F.flatten(F.transform("copy.pieces", lambda p: F.array_repeat(cut(p), p["times"].cast("int")))), " ")

    # Through an array of one, the words of a text are found once, not for every piece.
    words = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    mixed = rows.withColumn("text", F.when(whole, F.col("text")).otherwise(F.transform(words, joined)[0]))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of ``documents`` by the default weights takes of each document."""
    return mix_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
