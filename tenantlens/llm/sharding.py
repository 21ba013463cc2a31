"""Shards of limited size by extendible hashing.

A row belongs to the bucket of its hash's leading bits. The directory starts with
one bucket of no bits; a bucket over the byte limit splits on the next bit, the
others stay, so every shard keeps within the limit and a growing corpus only
splits the shards that overflow.

The directory is built from sums over short prefixes, not from rows: one pass
counts bytes per cell, a prefix long enough for most cells to be far below the
limit, and each cell looks up the shortest of its own prefixes that fits. Cells
that are still too large go through the same steps with longer prefixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tenantlens.session import materialize

SHARD_BYTES = 64 << 20
CELL_BITS = 5  # a cell holds about 1/32 of a shard
BROADCAST_CELLS = 1 << 17


def _prefix(hashed: str, bits: int) -> Column:
    """The leading ``bits`` of a 64-bit hash as a number (no bits: 0)."""
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("bigint")


def _directory(sized: DataFrame, bits: int, done: int, limit: int) -> DataFrame:
    """For each cell of ``bits`` bits the depth of its bucket, more than ``done`` bits;
    null where the cell itself must split further. A bucket of one hash can't split."""
    measures = [F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high")]
    cells = (sized.groupBy(_prefix("hash", bits).alias("cell"))
             .agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")))
    above = cells.withColumn("depth", F.explode(F.sequence(F.lit(done), F.lit(bits)))) \
        .withColumn("bucket", F.call_function("shiftrightunsigned", "cell", (F.lit(bits) - F.col("depth")).cast("int")))
    buckets = above.groupBy("depth", "bucket").agg(*measures)
    fits = buckets.filter((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
    found = (above.select("cell", "depth", "bucket").join(fits.select("depth", "bucket", F.col("bytes").alias("shard_bytes")), ["depth", "bucket"])
             .groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("at")))
    return cells.select("cell").join(found, "cell", "left").select("cell", "at.depth", "at.shard_bytes")


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, the bits of its bucket as text (and ``+n`` for the n-th
    overflow page), ``depth``, the number of bits, and ``shard_bytes``, the text it holds.

    The hash covers id and text, so rows that share an id can part. Null texts and ids
    are hashed like others, a null text has no bytes. A single row over the limit gets
    a shard of its own. Equal rows can't be told apart by any bit: if they exceed the
    limit together, they fill overflow pages of the same bucket. Columns of ``docs``
    with the names of the new ones are replaced.
    """
    bytes_ = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    sized = materialize(docs.select(F.xxhash64("doc_id", "text").alias("hash"), bytes_.alias("bytes")))
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    bits = min(48, max(0, math.ceil(math.log2(max(total / shard_bytes, 1)))) + CELL_BITS)
    docs = docs.drop("shard", "depth", "shard_bytes")
    placed = docs.withColumn("_hash", F.xxhash64("doc_id", "text")).withColumn("_bytes", bytes_)
    depth, held, open_ = F.lit(None).cast("int"), F.lit(None).cast("bigint"), sized
    done = step = heavy = 0
    while True:
        directory = materialize(_directory(open_, bits, done, shard_bytes))
        names = [f"_cell{step}", f"_depth{step}", f"_held{step}"]
        entries = directory.toDF(*names)
        size = directory.count()
        placed = placed.join(F.broadcast(entries) if size <= BROADCAST_CELLS else entries, _prefix("_hash", bits) == F.col(names[0]), "left")
        depth, held = F.coalesce(depth, F.col(names[1])), F.coalesce(held, F.col(names[2]))
        heavy += directory.filter(F.col("shard_bytes") > shard_bytes).count()
        if directory.filter("depth is null").isEmpty():
            break
        split = directory.filter("depth is null").select("cell")
        open_ = open_.withColumn("cell", _prefix("hash", bits)).join(split, "cell", "left_semi").drop("cell")
        done, bits, step = bits + 1, min(64, bits + 12), step + 1
    placed = placed.withColumn("depth", depth.cast("int")).withColumn("shard_bytes", held)
    bits_text = F.substring(F.lpad(F.bin("_hash"), 64, "0"), F.lit(1), F.col("depth"))
    placed = placed.withColumn("shard", F.coalesce(bits_text, F.lit("")))
    columns = [*docs.columns, "shard", "depth", "shard_bytes"]
    if heavy == 0:
        return placed.select(columns)
    # Rows that no bit can part, or a single row over the limit: pages of one bucket.
    number = F.row_number().over(Window.partitionBy("_hash").orderBy("_bytes")) - 1
    fitting = F.greatest(F.floor(F.lit(shard_bytes) / F.greatest("_bytes", F.lit(1))), F.lit(1))
    paged = (placed.filter(F.col("shard_bytes") > shard_bytes).withColumn("_page", F.floor(number / fitting))
             .withColumn("shard_bytes", F.sum("_bytes").over(Window.partitionBy("_hash", "_page")))
             .withColumn("shard", F.when(F.col("_page") > 0, F.concat("shard", F.lit("+"), F.col("_page"))).otherwise(F.col("shard"))))
    return placed.filter(F.col("shard_bytes") <= shard_bytes).select(columns).unionByName(paged.select(columns))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each of ``documents``, none over 64 MiB of text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return assign_shards(docs).select("doc_id", "shard", "depth", "shard_bytes")
