"""CRM extracts for dashboards: customers, deals and sales actions, flattened
and linked to application companies through the hand-kept id map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.crm import (custom_field_map, joined_names, latest_versions, link_companies,
                                      stay_entry)
from tenantlens.sources.paged import read_paged_records
from tenantlens.sources.tables import SCHEMAS, SourceTables

# CRM entities fetched from the paged service and the source table each lands as.
CRM_ENTITIES = {"customers": "crm_customers", "deals": "crm_deals", "actions": "crm_actions"}
# How the service names the page size of each entity; records lie under the entity's name.
PAGE_SIZE_PARAMETER = {"customers": "limit", "deals": "limit", "actions": "perPage"}

CUSTOMER_SCALARS = ["id", "name", "address", "telNo", "webUrl", "employee", "closingMonth", "createdAt",
                    "updatedAt", "capital", "ownerRole"]
DEAL_SCALARS = ["id", "name", "dealCode", "amount", "closingLeadtime", "fromEmail", "memo", "createdAt",
                "updatedAt", "reason", "totalCost", "totalProfit", "expectedContractDate"]
ACTION_SCALARS = ["id", "startDatetime", "createdAt", "updatedAt", "endDatetime", "active", "syncCalendar",
                  "preNote", "result", "extraResult"]


def flatten_customers(customers: DataFrame, id_map: DataFrame, companies: DataFrame) -> DataFrame:
    flat = customers.select(*CUSTOMER_SCALARS, custom_field_map(F.col("customerCustoms")).alias("custom_fields"))
    return link_companies(flat, "id", id_map, companies)


def crm_customers_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers with custom fields as a map, linked to application companies."""
    t = SourceTables.from_folder(spark, source_dir)
    return flatten_customers(t.crm_customers, t.crm_id_map, t.companies)


def flatten_deals(deals: DataFrame, id_map: DataFrame, companies: DataFrame) -> DataFrame:
    latest = latest_versions(deals)
    flat = latest.select(
        *DEAL_SCALARS,
        F.col("dealType.name").alias("deal_type"),
        F.col("customer.id").alias("customer_id"), F.col("customer.name").alias("customer_name"),
        F.col("phase.name").alias("phase"),
        joined_names(F.col("phaseStayDays"), stay_entry).alias("phase_stay"),
        F.col("product.name").alias("product"), F.col("probability.name").alias("probability"),
        F.col("channel.name").alias("channel"), F.col("user.name").alias("user"),
        custom_field_map(F.col("dealCustoms")).alias("custom_fields"))
    return link_companies(flat, "customer_id", id_map, companies)


def crm_deals_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each CRM deal, flattened and linked through its customer."""
    t = SourceTables.from_folder(spark, source_dir)
    return flatten_deals(t.crm_deals, t.crm_id_map, t.companies)


def flatten_actions(actions: DataFrame, flat_deals: DataFrame) -> DataFrame:
    refs = []
    for ref in ("pattern", "deal", "purpose", "creator"):
        refs += [F.col(f"{ref}.id").alias(f"{ref}_id"), F.col(f"{ref}.name").alias(f"{ref}_name")]
    flat = actions.select(*ACTION_SCALARS, *refs, joined_names(F.col("invitees")).alias("invitees"))
    deal_links = flat_deals.select(F.col("id").alias("_deal"), "customer_id", "customer_name",
                                   "linked_company_name", "linked_company_id")
    return flat.join(deal_links, flat.deal_id == deal_links._deal, "left").drop("_deal")


def crm_actions_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM sales actions with nested references, invitees, and the deal's customer and company."""
    t = SourceTables.from_folder(spark, source_dir)
    return flatten_actions(t.crm_actions, flatten_deals(t.crm_deals, t.crm_id_map, t.companies))


def land_crm_pages(spark: SparkSession, entity: str, out_path: str, **fetch_options: str) -> DataFrame:
    """Fetch one CRM entity from the paged service and land it as a Parquet table.

    ``fetch_options`` configure the paged source (``fetcher``, ``endpoint`` or
    ``pathTemplate``, ``pageSize``, ``pagesPerTask``); ``recordsKey`` and
    ``sizeParam`` default to the names the service uses for the entity. Records
    are landed exactly as fetched, with the page they came from; versions of a
    deal that appear twice stay twice (``merge_deals`` folds them). Returns the
    landed table read back."""
    table = CRM_ENTITIES[entity]
    names = {"recordsKey": entity, "sizeParam": PAGE_SIZE_PARAMETER[entity]}
    records = read_paged_records(spark, SCHEMAS[table], **names | fetch_options)
    records.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def landing_summary(landed: dict) -> DataFrame:
    """Per landed entity: pages, records and distinct record ids."""
    frames = [df.agg(F.lit(entity).alias("entity"), F.count_distinct("page").alias("pages"),
                     F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids"))
              for entity, df in landed.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
