"""Joins of event tables to small reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_known(rows: DataFrame, known: DataFrame, key: str, known_key: str, row_id: str) -> DataFrame:
    """Left join of ``rows`` to ``known`` where most rows may lack the key.

    A shuffle sends all NULL keys to one task. Here a row without key is given one of its
    own, made of ``row_id``, which matches nothing and spreads such rows over all tasks.
    ``known_key`` is dropped."""
    own = F.concat(F.lit("\0"), F.coalesce(F.col(row_id).cast("string"), F.lit("")))
    left = rows.withColumn("_key", F.coalesce(F.col(key).cast("string"), own))
    right = known.withColumn("_key", F.col(known_key).cast("string")).drop(known_key)
    return left.join(right, "_key", "left").drop("_key")
