"""Documents that hold passages of a benchmark.

A passage of the size of a benchmark item is fingerprinted by SimHash over its words.
Fingerprints are cut into one block more than the bits they may differ in, so any two
within that radius agree in a block, and blocks find them by equality. What is found
counts only if the passage shares enough of the item's runs of five words, weighted by
their length.

A passage without a single run in common with any item can't reach that similarity,
so only passages placed by a shared run are fingerprinted. Items too short for a run count
where they stand word for word. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantlens.session import materialize

RUN = 5  # words
SIMILARITY = 0.8
RADIUS = 16  # bits
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 500_000
_LENGTH_BITS = 63


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(WORD), F.lit(0))


# The functions below refer to their column many times, within loops over arrays: it must
# be computed by a select of its own, or Spark would evaluate it anew for each element.

def _runs(column: str) -> Column:
    """Hashes of all runs of ``RUN`` words."""
    words = F.col(column)
    at = F.when(F.size(words) >= RUN, F.sequence(F.lit(1), F.size(words) - RUN + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.slice(words, i, RUN)))


def _hashed(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _weighted(column: str) -> Column:
    """Hashes of all different runs, their lowest bits holding the run's length."""
    words = F.col(column)
    at = F.sequence(F.lit(1), F.size(words) - RUN + 1)

    def one(i: Column) -> Column:
        run = F.array_join(F.slice(words, i, RUN), " ")
        return F.xxhash64(run).bitwiseAND(F.lit(~_LENGTH_BITS)).bitwiseOR(F.least(F.char_length(run), F.lit(_LENGTH_BITS)).cast("bigint"))

    return F.array_distinct(F.transform(at, one))


def _weight(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, run: total + run.bitwiseAND(F.lit(_LENGTH_BITS).cast("bigint")))


def simhash(column: str) -> Column:
    """64 bits, each the majority of that bit among the words' ``hashes``."""
    hashes = F.col(column)

    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("bigint"), lambda x, y: x.bitwiseOR(y))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in ``RADIUS + 1`` pieces, each with its number."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    piece = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1).cast("bigint"))
    return F.array(*(piece(a, b) for a, b in zip(cuts, cuts[1:])))


def _small(frame: DataFrame, rows: int) -> DataFrame:
    """Broadcast if it has few rows, else joined by a shuffle."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where items under ``RUN`` words stand word for word; None without such items."""
    items = items.filter(F.size("words").between(1, RUN - 1)).select("item_id", F.size("words").alias("n"), F.array_join("words", " ").alias("run"))
    lengths = [r.n for r in items.select("n").distinct().collect()]  # four at most
    if not lengths:
        return None
    words = docs.select(row_key().alias("row_key"), _words("text").alias("words")).withColumn("n", F.explode(F.array(*map(F.lit, lengths))))
    at = F.when(F.size("words") >= F.col("n"), F.sequence(F.lit(1), F.size("words") - F.col("n") + 1))
    runs = words.select("row_key", "n", F.posexplode(F.transform(at, lambda i: F.array_join(F.slice("words", i, F.col("n")), " "))).alias("start", "run"))
    return runs.join(items, ["n", "run"]).select("row_key", "item_id", "start", F.lit(1.0).alias("similarity")).distinct()


def leaked_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` like an item: ``row_key`` (see ``row_key``), ``item_id``, ``start``
    (its first word, from 0) and ``similarity``. Items under five words have to stand there
    word for word; items without words are nowhere."""
    items = benchmark.select("item_id", _words("text").alias("words"))
    short = _short_items(docs, items)
    items = (items.filter(F.size("words") >= RUN)
             .withColumn("item_words", F.size("words")).withColumn("hashes", _hashed("words")))
    items = materialize(items.select("item_id", "item_words", _runs("words").alias("runs"), _weighted("words").alias("item_runs"),
                                     simhash("hashes").alias("item_print")))
    anchors = items.select("item_words", F.posexplode("runs").alias("offset", "run")).distinct()
    # Where an item would start in a document if the run they share is in its place.
    runs = docs.select(row_key().alias("row_key"), _words("text").alias("words")).select("row_key", F.posexplode(_runs("words")).alias("at", "run"))
    placed = (runs.join(_small(anchors, anchors.count()), "run")
              .select("row_key", "item_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct())
    by_row = placed.groupBy("row_key").agg(F.collect_set(F.struct("start", "item_words")).alias("places"))
    windows = (docs.select(row_key().alias("row_key"), F.col("text")).join(by_row, "row_key").dropDuplicates(["row_key"])
               .select("row_key", "places", _words("text").alias("words"))
               .select("row_key", "words", F.explode("places").alias("place"))
               .select("row_key", "place.start", "place.item_words", F.slice("words", F.col("place.start") + 1, F.col("place.item_words")).alias("words"))
               .withColumn("hashes", _hashed("words")).filter(F.size("hashes") >= RUN))
    windows = materialize(windows.select("row_key", "start", "item_words", simhash("hashes").alias("print"), _weighted("words").alias("runs")))
    index = items.select("item_id", "item_words", "item_runs", "item_print", F.posexplode(_blocks("item_print")).alias("block", "value"))
    found = (windows.select("*", F.posexplode(_blocks("print")).alias("block", "value"))
             .join(_small(index, index.count()), ["item_words", "block", "value"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    # Of the blocks in which a pair agrees, the first reports it.
    agreed = F.array_position(F.zip_with(_blocks("print"), _blocks("item_print"), lambda x, y: x == y), True)
    alike = _weight(F.array_intersect("runs", "item_runs")) / _weight(F.array_union("runs", "item_runs"))
    found = (found.filter(agreed == F.col("block") + 1).select("row_key", "item_id", "start", alike.alias("similarity"))
             .filter(F.col("similarity") >= similarity))
    return found if short is None else found.unionByName(short)


def row_key() -> Column:
    """Tells rows apart that share an id; equal rows share their findings."""
    return F.xxhash64("doc_id", "text")


def contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``contaminated``, the ``item_ids`` it holds passages of, and the
    highest ``similarity`` (0 if none). Null and empty texts hold none."""
    found = (leaked_passages(docs, benchmark, similarity).groupBy("row_key")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity")))
    rows = docs.select("doc_id", row_key().alias("row_key")).join(found, "row_key", "left")
    return rows.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                       F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"),
                       F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    found = leaked_passages(docs, benchmark, similarity).select(F.col("row_key").alias("_key")).distinct()
    return docs.join(found, row_key() == F.col("_key"), "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``."""
    return contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
