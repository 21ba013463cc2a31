"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tenantlens.session import materialize


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``materialize`` for loops: the shuffle files behind ``df`` are deleted as soon as it is
    written, so that disk use doesn't add up over the turns."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return materialize(df.select("*"))  # a plan of its own, made under the new setting
    finally:
        conf.set(_FREE_SHUFFLES, before)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches (``id``, ``component``).

    ``links`` has columns ``a`` and ``b``. Links are rewired in turns: first the larger
    neighbours of a node are tied to its smallest neighbour, then the smaller ones.
    Both keep components and shorten paths, until every node hangs on its smallest.
    A node with very many links costs rows, never one large group.
    """
    tied = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state = None
    while True:
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        tied = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = tied.groupBy("a").agg(F.min("b").alias("low"))
        tied = settled(tied.join(smallest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
                           .select("x.a", F.col("x.low").alias("b")).filter("a <> b").distinct())
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return tied.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .unionByName(tied.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
