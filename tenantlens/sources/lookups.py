"""Lookup tables (endpoint catalog, id maps, translations) and their checks.

Lookups are joined into large fact tables. They are broadcast only after their
row count has been checked against a bound; past the bound the join is left
to the optimizer, which shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.labels import endpoint_name

# Largest lookup broadcast to every task; larger ones take a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, key: str | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap even
    when the table turns out to be large. With ``key`` a repeated key is an error,
    since each copy would repeat the rows it is joined to.
    """
    if key is not None:
        repeated = [r[0] for r in df.groupBy(key).count().where("count > 1").limit(5).collect()]
        if repeated:
            raise ValueError(f"lookup keys occur more than once: {repeated}")
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def repeated_keys(df: DataFrame, key_cols: list[str], table: str, key_text=None) -> DataFrame:
    """Keys occurring more than once: (table, lookup_key, occurrences)."""
    key = key_text if key_text is not None else F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols])
    return (df.groupBy(*key_cols).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table"), key.alias("lookup_key"), "occurrences"))


def endpoint_catalog(endpoints: DataFrame, scopes=("area", "company")) -> DataFrame:
    """Catalogued import/export URLs: url, scope, operation (last path segment)."""
    return (endpoints.where(F.col("scope").isin(*scopes))
            .select("url", "scope", endpoint_name(F.col("url")).alias("operation")))
