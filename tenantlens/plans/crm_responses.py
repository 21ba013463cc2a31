"""CRM records out of kept responses of the CRM service.

A fetch asks for all customers, deals or actions of one sales office in numbered pages.
Requests fail, bodies are cut off, pages are fetched twice or never come. What arrived
whole is landed as record tables; the report tells which pages to fetch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans.crm import CRM_ENTITIES
from tenantlens.session import scratch_path
from tenantlens.sources.tables import SCHEMAS, SourceTables

PAGE_SIZE = 100
FETCH = ["fetch_id", "resource"]


def whole_responses(responses: DataFrame) -> DataFrame:
    """The newest successful response with a whole body for each page of a fetch:
    ``fetch_id``, ``resource``, ``page``, ``response_id`` and the ``total_count`` it states."""
    read = F.from_json("body", "totalCount bigint, _broken string", {"columnNameOfCorruptRecord": "_broken"})
    whole = (responses.where("status = 200").select("id", *FETCH, "page", "fetched_at", read.alias("read"))
             .where("read.totalCount is not null and read._broken is null"))
    return (whole.groupBy(*FETCH, "page").agg(F.max(F.struct("fetched_at", "id", "read.totalCount")).alias("newest"))
            .select(*FETCH, "page", F.col("newest.id").alias("response_id"), F.col("newest.totalCount").alias("total_count")))


def response_records(responses: DataFrame, whole: DataFrame, resource: str) -> DataFrame:
    """The records of one resource as the service gave them, with their fetch and page.
    Fields left out are NULL; versions of a deal that came twice stay twice."""
    body = F.from_json("body", f"{resource} array<struct<{SCHEMAS[CRM_ENTITIES[resource]]}>>")
    chosen = whole.where(F.col("resource") == resource).select(F.col("response_id").alias("id"))
    return (responses.where(F.col("resource") == resource).join(chosen, "id", "left_semi")
            .select("fetch_id", "page", F.explode(body[resource]).alias("record")).select("fetch_id", "page", "record.*"))


def missing_pages(whole: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages that a fetch should have by its total count and that never came whole."""
    last = F.greatest(F.ceil(F.max("total_count") / page_size), F.lit(1)).cast("int")
    expected = whole.groupBy(*FETCH).agg(last.alias("last")).select(*FETCH, F.explode(F.sequence(F.lit(1), "last")).alias("page"))
    return expected.join(whole, [*FETCH, "page"], "left_anti")


def crm_page_extract(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Lands ``crm_pages`` as one table for each resource under ``out_path`` and returns a
    row per fetch: its stated ``total_count``, ``pages`` landed, ``records``, ``distinct_ids``
    and the ``missing_pages``. A fetch without any whole response misses page 1 at least."""
    responses = SourceTables.from_folder(spark, source_dir).crm_pages
    out_path = out_path or scratch_path(spark, "crm_records")
    whole = whole_responses(responses).checkpoint()
    for resource, table in CRM_ENTITIES.items():
        response_records(responses, whole, resource).write.parquet(f"{out_path}/{table}")
    landed = [spark.read.parquet(f"{out_path}/{table}").groupBy("fetch_id").agg(F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids"))
              .withColumn("resource", F.lit(resource)) for resource, table in CRM_ENTITIES.items()]
    pages = whole.groupBy(*FETCH).agg(F.max("total_count").alias("total_count"), F.count("*").alias("pages"))
    missing = missing_pages(whole).groupBy(*FETCH).agg(F.sort_array(F.collect_list("page")).alias("missing"))
    found = responses.select(*FETCH).distinct().join(pages, FETCH, "left").join(missing, FETCH, "left")
    found = found.join(landed[0].unionByName(landed[1]).unionByName(landed[2]), FETCH, "left")
    absent = F.when(F.col("pages").isNull(), F.array(F.lit(1))).otherwise(F.coalesce("missing", F.array().cast("array<int>")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select(*FETCH, "total_count", zero("pages"), zero("records"), zero("distinct_ids"), F.array_join(absent.cast("array<string>"), ",").alias("missing_pages"))
