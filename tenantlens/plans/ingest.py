"""Loading the raw extracts into analysis tables.

* ``prepare_log_rows`` / ``ingest_logs``: one row per request id, payload fields
  parsed once, written partitioned by date with dynamic partition overwrite;
  ``log_quarantine`` lists the table's requests without a readable payload.
* ``incremental_load``: appends the requests that the table doesn't hold yet; a batch becomes visible only when its commit record is written, so a
  stopped run leaves nothing half-loaded and a repeated run adds nothing twice.
* ``compact_log_table``: merges the small files that such loads leave.
* ``prepare_objects`` / ``ingest_objects``: the current-state object table with
  lifecycle flags, and a quarantine of rows that break the object rules.
* ``merge_deals``: folds fetched CRM deal versions into the deal table by id.
* ``lookup_validation``: repeated keys in the lookup tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.payload import integer_or_null, parsed, payload_fields
from tenantlens.operators.objects import lifecycle_flags
from tenantlens.session import materialize, scratch_path
from tenantlens.sources.files import publish_table, published_or_none, read_published
from tenantlens.sources.lookups import repeated_keys
from tenantlens.sources.records import append_record, read_if_exists, read_records
from tenantlens.sources.tables import SCHEMAS, SourceTables

LOG_COLUMNS = ["id", "company_id", "company_user_id", "plant_id", "plant_area_id", "platform", "url",
               "request_parameters", "created_at", "payload_email", "payload_plant_id", "payload_plant_area_id",
               "log_date"]
LOG_TABLE_SCHEMA = (SCHEMAS["company_logs"] + ", payload_email string, payload_plant_id bigint, "
                    "payload_plant_area_id bigint, log_date date")
READABLE = "payload_is_object"  # stored with each row of the log table

ROWS_PER_FILE = 5_000_000


def _files_per_date(logs: DataFrame) -> int:
    """Enough files a date for its busiest day, from a count that reads one column."""
    most = logs.groupBy(F.to_date("created_at")).count().agg(F.max("count")).first()[0] or 0
    return -(-most // ROWS_PER_FILE) or 1


def _has_repeats(logs: DataFrame) -> bool:
    """Whether a request id occurs twice on one date, from counts that read two columns."""
    return (logs.groupBy(F.to_date("created_at"), "id").count().agg(F.max("count")).first()[0] or 0) > 1


def prepare_log_rows(logs: DataFrame, files_per_date: int | None = None) -> DataFrame:
    """One row per request id with the parsed payload fields and ``log_date``."""
    return _log_table_rows(logs, files_per_date).select(*LOG_COLUMNS)


def _log_table_rows(logs: DataFrame, files_per_date: int | None) -> DataFrame:
    """The rows of the log table, ``READABLE`` included.

    Rows are spread over ``files_per_date`` hash buckets of the id within each
    date; the de-duplication reuses that partitioning, so the log is shuffled
    once and each date is written as a bounded number of files even on a day
    that holds a large share of all requests. It sorts whole requests, so it is
    left out where no id repeats."""
    files_per_date = files_per_date or _files_per_date(logs)
    rows = (logs.withColumns({"log_date": F.to_date("created_at"), "_bucket": F.pmod(F.xxhash64("id"), F.lit(files_per_date))})
            .repartition("log_date", "_bucket"))
    if _has_repeats(logs):
        rows = rows.dropDuplicates(["log_date", "_bucket", "id"])
    rows = rows.withColumn("_payload", payload_fields(F.col("request_parameters"), "email", "plant_id", "plant_area_id"))
    readable = parsed(F.col("_payload"))
    return rows.withColumns({
        "payload_email": F.when(readable, F.col("_payload.email")),
        "payload_plant_id": F.when(readable, integer_or_null(F.col("_payload.plant_id"))),
        "payload_plant_area_id": F.when(readable, integer_or_null(F.col("_payload.plant_area_id"))),
        READABLE: readable,
    }).select(*LOG_COLUMNS, READABLE)


def ingest_logs(logs: DataFrame, table_path: str, files_per_date: int | None = None) -> None:
    """Write the log table partitioned by ``log_date``, replacing only the dates
    present in this extract."""
    (_log_table_rows(logs, files_per_date).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(table_path))


def log_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The requests of the log table whose payload is missing or not a JSON object. Each row
    carries that mark, so the list stays complete when only some dates are loaded again."""
    return spark.read.parquet(table_path).where(~F.col(READABLE)).select(*LOG_COLUMNS)


def read_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LOG_COLUMNS)


def log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the request-log extract into a date-partitioned table and read it back."""
    t = SourceTables.from_folder(spark, source_dir)
    table = scratch_path(spark, "log_table")
    ingest_logs(t.company_logs, table)
    return read_log_table(spark, table)


# --- incremental load ---------------------------------------------------------

_COMMITS = "_commits"
COMMIT_SCHEMA = "batch string, low bigint, high bigint, committed_at timestamp"


def commit_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The commit records of an incrementally loaded table (one per committed batch)."""
    return read_records(spark, f"{table_path}/{_COMMITS}", COMMIT_SCHEMA)


def high_water_mark(spark: SparkSession, table_path: str):
    """Largest request id committed to the table, or None when nothing is loaded."""
    return commit_log(spark, table_path).agg(F.max("high")).first()[0]


def _not_loaded(extract: DataFrame, table: DataFrame, mark: int) -> DataFrame:
    """The requests of ``extract`` that ``table``, loaded up to the id ``mark``, doesn't hold.

    Only dates and ids are compared. Whole requests meet nothing but the late ones among
    them, usually few, and are left to be dealt to files by date as in any other load."""
    key = [F.to_date("created_at").alias("log_date"), "id"]
    old = extract.where(F.col("id") <= mark)
    loaded = table.select("log_date", "id").join(old.select(key[0]).distinct(), "log_date", "left_semi")
    late = materialize(old.select(*key).join(loaded, ["log_date", "id"], "left_anti").distinct())
    new = extract.where(F.col("id") > mark)
    if late.isEmpty():
        return new
    same = F.to_date("created_at").eqNullSafe(F.col("_date")) & (F.col("id") == F.col("_id"))
    return new.unionByName(old.join(late.toDF("_date", "_id"), same, "left_semi"))


def incremental_load(spark: SparkSession, extract: DataFrame, table_path: str, files_per_date: int | None = None) -> dict:
    """Append the extract's requests that the table doesn't hold yet, in whatever order
    extracts arrive. Only the dates of the extract are looked up in the table.

    The batch is written under its own ``batch`` partition value; its commit
    record (with the new mark) is appended to the commit log only afterwards.
    Readers (``read_incremental_table``) see committed batches only, so a run
    stopped before its commit leaves no visible rows, and the next run loads
    the same ids again under a new batch. Late requests carry new ids and land
    in their own date partition.
    """
    mark = high_water_mark(spark, table_path)
    oldest, newest = extract.agg(F.min("id"), F.max("id")).first()
    if mark is not None and oldest is not None and oldest <= mark:  # higher ids can't be there yet
        extract = _not_loaded(extract, read_incremental_table(spark, table_path), mark)
    rows = prepare_log_rows(extract, files_per_date)
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    batch, written = f"b{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", Observation()
    (rows.withColumn("batch", F.lit(batch)).observe(written, F.count("*").alias("rows"))
     .write.mode("append").partitionBy("log_date", "batch").parquet(f"{table_path}/data"))
    if newest is None or not written.get.get("rows"):
        return {"batch": None, "low": mark, "high": mark, "rows": 0}
    high = newest if mark is None else max(mark, newest)
    append_record(spark, f"{table_path}/{_COMMITS}", (batch, mark, int(high), stamp), COMMIT_SCHEMA)
    return {"batch": batch, "low": mark, "high": int(high)}


def read_incremental_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an incrementally loaded log table."""
    rows = _visible_rows(spark, table_path)
    return rows.select(*LOG_COLUMNS) if rows is not None else spark.createDataFrame([], LOG_TABLE_SCHEMA)


def _visible_rows(spark: SparkSession, table_path: str) -> DataFrame | None:
    """What readers see: committed and merged batches, less what was merged. Both are joins on
    partition columns, which prune folders at the scan. The records are listed before the
    data, so that every batch they name is there in full."""
    merges = read_records(spark, f"{table_path}/{_MERGES}", MERGE_SCHEMA)
    batches = commit_log(spark, table_path).select("batch").unionByName(merges.select(F.col("merged").alias("batch")))
    data = read_if_exists(spark, f"{table_path}/data", lambda p: spark.read.parquet(p).select("*", "_metadata"))
    if data is None or "log_date" not in data.columns:
        return None
    return data.join(batches, "batch", "left_semi").join(merges, ["log_date", "batch"], "left_anti")


# --- merging of small files -----------------------------------------------------

_MERGES = "_merges"
MERGE_SCHEMA = "merged string, log_date date, batch string"  # one row for each batch of a date that a merged one replaces
TARGET_SIZE = 128 << 20


def _file_layout(rows: DataFrame) -> DataFrame:
    """Per date: rows, and the files, bytes and batches that hold them."""
    files = rows.groupBy("log_date", "batch", "_metadata.file_path").agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
    return files.groupBy("log_date").agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("size"),
                                         F.collect_set("batch").alias("batches"))


def compact_log_table(spark: SparkSession, table_path: str, target_size: int = TARGET_SIZE) -> DataFrame:
    """Merge the small files that frequent loads leave in an incrementally loaded log table.

    The rows of each date with more files than ``target_size`` asks for are written once more
    as one batch. A single record then shows readers the merged batch in place of those it
    replaces; before it they see the old files, also after a stop. Batches that a load adds
    meanwhile aren't in the record and stay. Dates already merged are left alone, and replaced
    files stay in place for readers still using them. Returns rows and files of each date."""
    rows = _visible_rows(spark, table_path)
    if rows is None:
        return spark.createDataFrame([], "log_date date, row_count bigint, files_before bigint, files_after bigint")
    merged = f"m{uuid.uuid4().hex}"
    wanted = F.ceil(F.col("size") / target_size)
    before = materialize(_file_layout(rows).withColumn("wanted", F.greatest(wanted, F.lit(1))))
    settled = (F.size("batches") == 1) & F.col("batches")[0].startswith("m")
    crowded = before.where((F.col("files") > F.col("wanted")) & ~settled)
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("id"), F.col("wanted"))
        (rows.drop("_metadata").join(crowded.select("log_date", "wanted"), "log_date").withColumn("_part", part).repartition("log_date", "_part")
         .drop("wanted", "_part").withColumn("batch", F.lit(merged))
         .write.mode("append").partitionBy("log_date", "batch").parquet(f"{table_path}/data"))
        (crowded.select(F.lit(merged).alias("merged"), "log_date", F.explode("batches").alias("batch"))
         .coalesce(1).write.mode("append").json(f"{table_path}/{_MERGES}"))
    after = _file_layout(_visible_rows(spark, table_path)).select("log_date", F.col("files").alias("files_after"))
    return before.join(after, "log_date").select("log_date", "row_count", F.col("files").alias("files_before"), "files_after")


# --- objects --------------------------------------------------------------------

OBJECT_COLUMNS = ["id", "kind", "plant_area_id", "company_user_id", "name", "platform", "created_at", "updated_at",
                  "deleted_at", "position_x", "data", "is_updated", "is_deleted", "is_located", "created_date"]


def object_problems(objects: DataFrame) -> DataFrame:
    """Adds ``problem``: unknown kind, updated before created, deleted before created, or NULL."""
    return objects.withColumn(
        "problem",
        F.when(~F.coalesce(F.col("kind").isin(*config.OBJECT_KINDS), F.lit(False)), F.lit("unknown_kind"))
        .when(F.col("updated_at") < F.col("created_at"), F.lit("updated_before_created"))
        .when(F.col("deleted_at") < F.col("created_at"), F.lit("deleted_before_created")))


def prepare_objects(objects: DataFrame) -> DataFrame:
    """Every object row with its lifecycle flags and creation date."""
    return lifecycle_flags(objects).select(*OBJECT_COLUMNS)


def object_quarantine(objects: DataFrame) -> DataFrame:
    return object_problems(objects).where(F.col("problem").isNotNull())


def ingest_objects(objects: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the object table partitioned by kind and the quarantine listing."""
    prepare_objects(objects).write.mode("overwrite").partitionBy("kind").parquet(table_path)
    object_quarantine(objects).write.mode("overwrite").parquet(quarantine_path)


def object_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and load the object extract; returns the written table."""
    t = SourceTables.from_folder(spark, source_dir)
    table = scratch_path(spark, "object_table")
    ingest_objects(t.area_objects, table, scratch_path(spark, "object_quarantine"))
    return spark.read.parquet(table).select(*OBJECT_COLUMNS)


# --- CRM deal upsert ---------------------------------------------------------------

DEAL_SUMMARY = ["id", "name", "updatedAt", "amount", "customer", "phase"]


def merge_deals(fetched: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The newest version of each deal among ``fetched`` records and the ``stored`` result
    of earlier merges, with all fields and a flag ``conflict``.

    Per id the records at the greatest ``updatedAt`` instant win. Where different
    records share that instant all of them stay, marked as a conflict, until a newer
    version settles it. The result depends on neither order nor batching, and merging
    the same records again changes nothing. Records are shuffled once, by id."""
    records = fetched if stored is None else fetched.unionByName(stored.drop("conflict"))
    of_deal = Window.partitionBy("id")
    return (records.repartition("id").distinct()
            .withColumn("_version", F.to_timestamp("updatedAt"))
            .withColumn("_newest", F.max("_version").over(of_deal))
            .where(F.col("_version").eqNullSafe(F.col("_newest")))
            .withColumn("conflict", F.count("*").over(of_deal) > 1)
            .drop("_version", "_newest"))


def upsert_deals(spark: SparkSession, fetched: DataFrame, table: str) -> DataFrame:
    """Merge ``fetched`` into the deal table published at ``table`` and return its deals.

    Deals and conflicting records are one dataset, published as its next version:
    a run stopped at any point leaves the previous version whole."""
    publish_table(merge_deals(fetched, published_or_none(spark, table)), table)
    return read_published(spark, table).where("not conflict").drop("conflict")


def deal_conflicts(spark: SparkSession, table: str) -> DataFrame:
    """The records of deals whose newest versions disagree."""
    return read_published(spark, table).where("conflict").drop("conflict")


def crm_deals_upsert(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the fetched deal records into the deal table (a new one under the shared
    working folder when ``table`` is not given) and return the main fields of its deals."""
    t = SourceTables.from_folder(spark, source_dir)
    return upsert_deals(spark, t.crm_deals, table or scratch_path(spark, "crm_deal_table")).select(*DEAL_SUMMARY)


# --- lookups ---------------------------------------------------------------------------

def build_lookup_validation(t: SourceTables) -> DataFrame:
    """Repeated keys in the endpoint catalog, the CRM id map and label translations."""
    endpoints = repeated_keys(t.endpoints, ["url"], "endpoints")
    id_map = repeated_keys(t.crm_id_map, ["customer_id"], "crm_id_map")
    names = t.color_labels.select("id", F.inline("names")).select("id", "language")
    labels = repeated_keys(names, ["id", "language"], "color_labels",
                           key_text=F.concat(F.col("id").cast("string"), F.lit(":"), F.col("language")))
    return endpoints.unionByName(id_map).unionByName(labels)


def lookup_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lookup_validation(SourceTables.from_folder(spark, source_dir))
