"""Calendar spines and running totals.

A spine is generated per entity with ``explode(sequence(...))`` -- a narrow,
per-row generator, not a join -- so it scales with the entity table and needs
no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_spine(entities: DataFrame, first: _dt.date, last: _dt.date, col: str = "day") -> DataFrame:
    """Each entity row once per day in [first, last]."""
    return entities.withColumn(col, F.explode(F.sequence(F.lit(first), F.lit(last))))


def step_spine(entities: DataFrame, first: _dt.date, last: _dt.date, days: int, col: str) -> DataFrame:
    """Each entity row once per ``days``-day step from ``first`` to ``last``."""
    return entities.withColumn(
        col, F.explode(F.sequence(F.lit(first), F.lit(last), F.make_dt_interval(F.lit(days)))))


def running_total(spine: DataFrame, increments: DataFrame, keys: list[str], day_col: str,
                  value_col: str, first: _dt.date, out_col: str) -> DataFrame:
    """Cumulative sum of ``value_col`` over ``day_col`` for each key, on the spine.

    Increments dated before ``first`` are folded into ``first`` as an opening
    balance; increments after the spine's end are ignored by the left join. The
    window runs per key over the spine's days only, so its partitions are small.
    """
    folded = (increments
              .withColumn(day_col, F.greatest(F.col(day_col), F.lit(first)))
              .groupBy(*keys, day_col).agg(F.sum(value_col).alias("_inc")))
    w = (Window.partitionBy(*keys).orderBy(day_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spine.join(folded, [*keys, day_col], "left")
            .withColumn(out_col, F.sum(F.coalesce(F.col("_inc"), F.lit(0))).over(w).cast("bigint"))
            .drop("_inc"))
