"""Handing over a customer's data and removing it from the shared tables.

Each table is read and written once, its rows marked as handed over or kept, so the two
parts always add up to the table. All tables become visible by one record: a run that
stops before leaves the former state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payload import normalized_email, payload_text
from tenantlens.operators.joins import join_known
from tenantlens.plans.common import default_tenant
from tenantlens.session import scratch_path
from tenantlens.sources.files import current_version, publish_set
from tenantlens.sources.tables import SCHEMAS, SourceTables

PART = "part"
EXPORTED, KEPT = "exported", "kept"
TABLES = ["companies", "plants", "plant_areas", "company_users", "company_logs", "area_objects", "color_labels"]


def _part(leaves: Column) -> Column:
    return F.when(leaves, EXPORTED).otherwise(KEPT).alias(PART)


def _split_by(rows: DataFrame, *tests: tuple[str | Column, DataFrame]) -> DataFrame:
    """Marks the rows of which some key is among those that leave, a table of one column."""
    marked, found = rows, []
    for i, (key, leaving) in enumerate(tests):
        known = leaving.toDF("_leaving").distinct().withColumn(f"_found{i}", F.lit(True))
        marked = join_known(marked.withColumn("_by", F.col(key) if isinstance(key, str) else key), known, "_by", "_leaving", "id")
        found.append(F.col(f"_found{i}"))
    return marked.select(*rows.columns, _part(F.coalesce(*found)))


def split_tenant(t: SourceTables, company_id: int) -> dict[str, DataFrame]:
    """The seven tenant tables, each row marked in ``part``. A request without a company
    belongs to the tenant if its user or the e-mail in its payload does."""
    of_tenant = F.col("company_id") == company_id
    plants = t.plants.where(of_tenant).select("id")
    areas = t.plant_areas.join(plants.withColumnRenamed("id", "plant_id"), "plant_id", "left_semi").select("id")
    users = t.company_users.where(of_tenant)
    emails = users.select(normalized_email(F.col("email"))).toDF("email").where("email is not null")
    logs = t.company_logs.select(*_columns("company_logs"))
    # Requests that name a company, by far the most, are decided without a join.
    named = logs.where("company_id is not null").select("*", _part(of_tenant))
    nameless = _split_by(logs.where("company_id is null"), ("company_user_id", users.select("id")),
                         (normalized_email(payload_text(F.col("request_parameters"), "email")), emails))
    return {
        "companies": t.companies.select("*", _part(F.col("id") == company_id)),
        "plants": t.plants.select("*", _part(of_tenant)),
        "plant_areas": _split_by(t.plant_areas, ("plant_id", plants)),
        "company_users": t.company_users.select("*", _part(of_tenant)),
        "company_logs": named.unionByName(nameless),
        "area_objects": _split_by(t.area_objects, ("plant_area_id", areas)),
        "color_labels": t.color_labels.select("*", _part(of_tenant)),
    }


def _columns(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def offboard_tenant(t: SourceTables, company_id: int, target: str) -> str:
    """Split all tables and publish both parts at ``target``; returns the version's path."""
    parts = split_tenant(t, company_id)
    return publish_set(t.spark, target, {name: lambda name=name: parts[name] for name in TABLES}, (PART,))


def _both_parts(spark: SparkSession, version: str, table: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[table]}, {PART} string").parquet(f"{version}/{table}")


def handed_over(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The customer's rows of one table, from the newest version at ``target``."""
    return _both_parts(spark, current_version(spark, target), table).where(F.col(PART) == EXPORTED).drop(PART)


def remaining_tables(spark: SparkSession, target: str) -> SourceTables:
    """The shared tables without the customer, all from the newest version at ``target``."""
    version = current_version(spark, target)
    return SourceTables(spark, {name: _both_parts(spark, version, name).where(F.col(PART) == KEPT).drop(PART) for name in TABLES})


def tenant_offboarding(spark: SparkSession, source_dir: str, company_id: int | None = None, target: str | None = None) -> DataFrame:
    """Hand over and remove one customer (by default the one with the lowest id). Returns the
    rows handed over and kept of each table, counted in what was written."""
    t = SourceTables.from_folder(spark, source_dir)
    company_id = default_tenant(t) if company_id is None else int(company_id)
    version = offboard_tenant(t, company_id, target or scratch_path(spark, "offboarding"))
    counts = [_both_parts(spark, version, name)
              .agg(F.count_if(F.col(PART) == EXPORTED).alias("exported_rows"), F.count_if(F.col(PART) == KEPT).alias("kept_rows"))
              .select(F.lit(name).alias("table_name"), "exported_rows", "kept_rows") for name in TABLES]
    return reduce(DataFrame.unionByName, counts)
