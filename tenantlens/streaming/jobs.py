"""Streaming jobs: daily active members, transfer counts, login resolution and
weekly new objects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import monday_of
from tenantlens.functions.payload import payload_id
from tenantlens.operators.logins import login_requests, user_email_keys
from tenantlens.session import scratch_path
from tenantlens.sources.lookups import checked_broadcast, endpoint_catalog
from tenantlens.sources.records import read_if_exists
from tenantlens.sources.tables import SCHEMAS, read_table

LATE_LIMIT = "10 days"


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over what matches ``file_glob`` in ``folder``, by default ``<name>*``:
    a single Parquet file, a table stored as a folder of part files, or a feed of
    files, read with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(folder, file_glob or f"{name}*"))


def event_time(ts: str = "created_at"):
    """The stored zone-less timestamp as an event-time column for watermarks.

    Only differences between event times matter to a watermark, so the session
    time zone used by the cast does not change which rows count as late."""
    return F.col(ts).cast("timestamp")


def _batch_writer(out_path: str):
    """foreachBatch function writing each micro-batch into its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_path, f"_batch={batch_id}"))
    return write


def run_to_table(updates: DataFrame, out_path: str, checkpoint: str, output_mode: str = "update",
                 available_now: bool = True, writer=None):
    """Start the stream into ``out_path``; with ``available_now`` process what is
    there and stop. Returns the finished (or running) query."""
    query = (updates.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(writer or _batch_writer(out_path)))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_latest(spark: SparkSession, out_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value of each key across the written micro-batches."""
    data = spark.read.parquet(out_path)
    return (data.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


# --- daily active members -------------------------------------------------------

def daily_active_updates(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Streaming distinct registered session users per company and day.

    Session events are kept for registered (company, user) pairs by a
    stream-static semi join and reduced to one row per (company, user, day) by a
    de-duplication whose state expires with the watermark (rows more than
    ten days older than the newest seen are dropped). The counts are then kept
    per (company, day): one state row per company and day."""
    members = users.select(F.col("id").alias("company_user_id"), "company_id")
    ev = (logs.where((F.col("url") == config.SESSION_URL) & F.col("company_id").isNotNull()
                     & F.col("company_user_id").isNotNull())
          .join(members, ["company_id", "company_user_id"], "left_semi")
          .withColumns({"day": F.to_date("created_at"), "event_ts": event_time()})
          .withWatermark("event_ts", LATE_LIMIT)
          .dropDuplicatesWithinWatermark(["company_id", "company_user_id", "day"]))
    return ev.groupBy("company_id", "day").agg(F.count("*").alias("users"))


def session_stream_daily_active(spark: SparkSession, source_dir: str, checkpoint: str | None = None,
                                out_path: str | None = None) -> DataFrame:
    """Run the daily-active stream over the log folder and return its table."""
    out_path = out_path or scratch_path(spark, "daily_active")
    checkpoint = checkpoint or scratch_path(spark, "daily_active_checkpoint")
    logs = stream_table(spark, source_dir, "company_logs")
    run_to_table(daily_active_updates(logs, read_table(spark, source_dir, "company_users")), out_path, checkpoint)
    return read_latest(spark, out_path, ["company_id", "day"], ["users"])


# --- transfer counts ----------------------------------------------------------------

def transfer_updates(logs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Streaming counts of area-level import/export requests per area, day and operation."""
    catalog = checked_broadcast(endpoint_catalog(endpoints, ("area",)), key="url")
    req = (logs.join(catalog, "url")
           .withColumn("area_id", F.coalesce(F.col("plant_area_id"),
                                             payload_id(F.col("request_parameters"), "plant_area_id")))
           .withColumns({"day": F.to_date("created_at"), "event_ts": event_time()})
           .withWatermark("event_ts", LATE_LIMIT)
           .dropDuplicatesWithinWatermark(["id"]))
    return req.groupBy("area_id", "day", "operation").agg(F.count("*").alias("count"))


def transfer_stream_counts(spark: SparkSession, source_dir: str, checkpoint: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    out_path = out_path or scratch_path(spark, "transfer_counts")
    checkpoint = checkpoint or scratch_path(spark, "transfer_counts_checkpoint")
    logs = stream_table(spark, source_dir, "company_logs")
    run_to_table(transfer_updates(logs, read_table(spark, source_dir, "endpoints")), out_path, checkpoint)
    return read_latest(spark, out_path, ["area_id", "day", "operation"], ["count"])


# --- login resolution -----------------------------------------------------------------

LOGIN_TABLE_COLUMNS = ["log_id", "created_at", "email", "user_id", "company_id"]
# Declared, so that a table whose first batches held no login can be read.
LOGIN_TABLE_SCHEMA = ("log_id bigint, created_at timestamp_ntz, email string, user_id bigint, company_id bigint, "
                      "_batch bigint, log_date date")


def _login_batch_writer(out_path: str, users: DataFrame):
    """Resolve one micro-batch of logins and append the ids not yet written.

    Ids already written by earlier batches are removed with an anti join that
    only reads the dates present in the batch (copies share their timestamp):
    the semi join on the ``log_date`` partition column lets dynamic partition
    pruning skip every other date folder. A replayed batch compares against
    earlier batches only and overwrites its own partition."""
    keyed = user_email_keys(users).select("email_key", "user_id", "company_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logins = (login_requests(batch).dropDuplicates(["log_id"])
                  .withColumn("log_date", F.to_date("created_at")))
        written = read_if_exists(spark, out_path, lambda p: spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(p))
        if written is not None:
            seen = (written.where(F.col("_batch") < batch_id)
                    .join(logins.select("log_date").distinct(), "log_date", "left_semi")
                    .select("log_id").distinct())
            logins = logins.join(seen, "log_id", "left_anti")
        resolved = logins.join(keyed, "email_key", "left").select(*LOGIN_TABLE_COLUMNS, "log_date")
        resolved.write.mode("overwrite").partitionBy("log_date").parquet(
            os.path.join(out_path, f"_batch={batch_id}"))
    return write


def login_stream_resolve(spark: SparkSession, source_dir: str, checkpoint: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Resolve arriving logins to registered users into an append-only table."""
    out_path = out_path or scratch_path(spark, "login_table")
    checkpoint = checkpoint or scratch_path(spark, "login_table_checkpoint")
    logs = stream_table(spark, source_dir, "company_logs")
    users = read_table(spark, source_dir, "company_users")
    run_to_table(logs.where(F.col("url") == config.LOGIN_URL), out_path, checkpoint, output_mode="append",
                 writer=_login_batch_writer(out_path, users))
    return read_login_table(spark, out_path)


def read_login_table(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(LOGIN_TABLE_SCHEMA).parquet(out_path).select(*LOGIN_TABLE_COLUMNS)


# --- weekly new objects -------------------------------------------------------------------

def weekly_new_object_updates(objects: DataFrame) -> DataFrame:
    """Streaming counts of objects per area, kind and Monday-start week.

    Objects have no lateness bound, so the state (one row per area, kind and
    week) is kept; it grows with the number of groups, not with the objects."""
    return (objects.groupBy(F.col("plant_area_id").alias("area_id"), "kind",
                            monday_of(F.to_date("created_at")).alias("week_start"))
            .agg(F.count("*").alias("new")))


def object_stream_weekly_new(spark: SparkSession, source_dir: str, checkpoint: str | None = None,
                             out_path: str | None = None) -> DataFrame:
    out_path = out_path or scratch_path(spark, "weekly_new_objects")
    checkpoint = checkpoint or scratch_path(spark, "weekly_new_objects_checkpoint")
    objects = stream_table(spark, source_dir, "area_objects")
    run_to_table(weekly_new_object_updates(objects), out_path, checkpoint)
    return read_latest(spark, out_path, ["area_id", "kind", "week_start"], ["new"])
