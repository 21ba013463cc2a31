"""Tenant isolation: requests that mix the data of two companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payload import integer_or_null, payload_fields
from tenantlens.operators.joins import join_known
from tenantlens.sources.tables import SourceTables

OWNERS = ["company_id", "user_company_id", "plant_company_id", "area_company_id"]


def build_cross_tenant_access(t: SourceTables) -> DataFrame:
    """Requests whose company, user, plant and area don't all belong to one company, with the
    owner of each. Plant and area ids missing in the columns are taken from the payload; an
    id that its table doesn't know has no owner, and no owner contradicts nobody.

    The log is read once. Requests without an id, most of them logins, are spread over all
    tasks, and copies of a request are removed only among the few that are reported."""
    payload = F.when(F.col("plant_id").isNull() | F.col("plant_area_id").isNull(),
                     payload_fields(F.col("request_parameters"), "plant_id", "plant_area_id"))
    requests = (t.company_logs.withColumn("_payload", payload)
                .select(F.col("id").alias("log_id"), "created_at", "url", "company_id", "company_user_id",
                        F.coalesce("plant_id", integer_or_null(F.col("_payload.plant_id"))).alias("plant_id"),
                        F.coalesce("plant_area_id", integer_or_null(F.col("_payload.plant_area_id"))).alias("area_id"))
                .where(F.coalesce("company_user_id", "plant_id", "area_id").isNotNull()))
    users = t.company_users.select(F.col("id").alias("_user"), F.col("company_id").alias("user_company_id"))
    plants = t.plants.select(F.col("id").alias("_plant"), F.col("company_id").alias("plant_company_id"))
    areas = (t.plant_areas.select(F.col("id").alias("_area"), F.col("plant_id").alias("_plant")).join(plants, "_plant")
             .select("_area", F.col("plant_company_id").alias("area_company_id")))
    owned = join_known(requests, users, "company_user_id", "_user", "log_id")
    owned = join_known(owned, plants, "plant_id", "_plant", "log_id")
    owned = join_known(owned, areas, "area_id", "_area", "log_id")
    return (owned.where(F.least(*OWNERS) != F.greatest(*OWNERS))
            .select("log_id", "created_at", "url", *OWNERS).dropDuplicates(["log_id"]))


def cross_tenant_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests in which a user, plant or area of one company is used under another."""
    return build_cross_tenant_access(SourceTables.from_folder(spark, source_dir))
