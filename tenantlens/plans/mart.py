"""Daily activity mart: the area calendar with every daily object and
import/export measure as a column, zero-filled.

The object and transfer measures are each aggregated to one row per
(area, day) before the single left join to the calendar, so the calendar is
joined twice regardless of how many measure columns there are, and the log
and the objects are each scanned once. Area-less
calendar rows never match (NULL keys do not join) and get zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.plans.common import resolve_as_of, resolve_run_date
from tenantlens.functions.labels import decode_platform
from tenantlens.operators.hierarchy import representative_area
from tenantlens.operators.objects import lifecycle_flags
from tenantlens.plans.daily import build_area_calendar, customer_objects, transfer_counts
from tenantlens.sources.lookups import endpoint_catalog
from tenantlens.sources.tables import SourceTables

PLATFORMS = ("unknown", "web", "app")


def lifecycle_columns() -> list[tuple[str, str, str]]:
    """(kind, state, platform) of each lifecycle column, in mart order:
    registered for all kinds, located for machines, updated, deleted."""
    cols = [(k, "registered", p) for k in config.OBJECT_KINDS for p in PLATFORMS]
    cols += [("machine", "located", p) for p in PLATFORMS]
    cols += [(k, "updated", p) for k in config.OBJECT_KINDS for p in PLATFORMS]
    cols += [(k, "deleted", p) for k in config.OBJECT_KINDS for p in PLATFORMS]
    return cols


def transfer_operations(t: SourceTables) -> list[str]:
    """Operation names of the catalog, area scope first, each scope sorted.

    A bounded list (the catalog's import/export entries) fetched to name the
    mart's columns."""
    rows = endpoint_catalog(t.endpoints).select("scope", "operation").distinct().collect()
    order = {"area": 0, "company": 1}
    return [r["operation"] for r in sorted(rows, key=lambda r: (order[r["scope"]], r["operation"]))]


def build_daily_activity_mart(t: SourceTables, as_of, run_date, operations: list[str] | None = None) -> DataFrame:
    operations = operations if operations is not None else transfer_operations(t)
    calendar = build_area_calendar(t, run_date)
    life = [(f"{k}_{s}_{p}", k, s, p) for k, s, p in lifecycle_columns()]
    in_state = {"registered": F.lit(True), "updated": F.col("is_updated"), "located": F.col("is_located"),
                "deleted": F.col("is_deleted") & (F.col("kind") != "machine")}
    objects = (lifecycle_flags(customer_objects(t, as_of)).withColumn("client", decode_platform(F.col("platform")))
               .groupBy(F.col("plant_area_id").alias("area_id"), F.col("created_date").alias("day"))
               .agg(*[F.count_if((F.col("kind") == k) & in_state[s] & (F.col("client") == p)).alias(name)
                      for name, k, s, p in life]))
    # Both scopes come from one scan of the log: area-level requests keep
    # their resolved area, company-level ones are booked to the company's
    # representative area, in one branch so the aggregate is computed once.
    counts = transfer_counts(t, run_date)
    rep = representative_area(t.companies, t.plants, t.plant_areas).select(
        F.col("company_id").alias("_rep_company"), F.col("area_id").alias("_rep_area"))
    booked = F.when(F.col("scope") == "area", F.col("area_id")).otherwise(F.col("_rep_area"))
    transfers = (counts.join(rep, counts.company_id == rep._rep_company, "left")
                 .select(booked.alias("area_id"), "day", "operation", "count")
                 .where(F.col("area_id").isNotNull())
                 .groupBy("area_id", "day")
                 .agg(*[F.sum(F.when(F.col("operation") == op, F.col("count"))).alias(op) for op in operations]))
    measures = [name for name, *_ in life] + operations
    out = (calendar.join(objects, ["area_id", "day"], "left")
           .join(transfers, ["area_id", "day"], "left"))
    return out.select("company_id", "company_name", "area_id", "area_name", "day",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measures])


def daily_activity_mart(spark: SparkSession, source_dir: str, as_of=None, run_date=None) -> DataFrame:
    """Area x day over the year to run_date with 48 lifecycle and all transfer columns."""
    t = SourceTables.from_folder(spark, source_dir)
    as_of = resolve_as_of(t, as_of)
    return build_daily_activity_mart(t, as_of, resolve_run_date(t, run_date, as_of))
