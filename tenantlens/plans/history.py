"""Histories kept up to date as new data arrives, without reading old data again.

* Active users: each load of the log adds the days on which its users were active to a
  small summary; the trailing counts of every past day come from the summary alone.
* Objects: each extract of the object table adds what it shows otherwise than the one before
  to a history of states with the dates from and until which they were seen.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.dates import month_start
from tenantlens.operators.activity import trailing_users_by_day
from tenantlens.operators.logins import member_events, session_users
from tenantlens.sources.records import append_record, read_if_exists, read_records
from tenantlens.sources.tables import SCHEMAS

_RECORDS = "_records"

# --- active users -------------------------------------------------------------------

SUMMARY_SCHEMA = "company_id bigint, company_user_id bigint, month date, days int, batch string"
LOAD_SCHEMA = "batch string, newest date"


def add_user_days(logs: DataFrame, table: str) -> None:
    """Add the sessions of one load of the log to the summary at ``table``.

    A user's active days of a month are the bits of one number. Loads are combined by OR, so
    repeated rows and repeated loads change nothing and late rows just add to their month. A
    load counts once its record is written; what a stopped run left is never read."""
    batch = uuid.uuid4().hex
    newest = logs.agg(F.max(F.to_date("created_at"))).first()[0]
    if newest is None:
        return
    day = F.to_date("created_at")
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    (session_users(logs).groupBy("company_id", "company_user_id", month_start(day).alias("month")).agg(F.bit_or(bit).alias("days"))
     .withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(f"{table}/data"))
    append_record(logs.sparkSession, f"{table}/{_RECORDS}", (batch, newest), LOAD_SCHEMA)


def active_users_by_day(users: DataFrame, table: str) -> DataFrame:
    """Per company and day up to the newest log date: the trailing day, week and month users,
    members of the company being who ``users`` lists now."""
    spark = users.sparkSession
    loads = read_records(spark, f"{table}/{_RECORDS}", LOAD_SCHEMA)
    newest = loads.agg(F.max("newest")).first()[0]
    data = read_if_exists(spark, f"{table}/data", lambda p: spark.read.schema(SUMMARY_SCHEMA).parquet(p))
    data = data if data is not None else spark.createDataFrame([], SUMMARY_SCHEMA)
    months = (data.join(loads, "batch", "left_semi").groupBy("company_id", "company_user_id", "month").agg(F.bit_or("days").alias("days")))
    active = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda i: F.getbit(F.col("days"), i) == 1)
    days = (member_events(months, users).withColumn("_day", F.explode(active))
            .select("company_id", "company_user_id", F.date_add("month", F.col("_day")).alias("day")))
    return trailing_users_by_day(days, F.lit(newest).cast("date"))


# --- objects ------------------------------------------------------------------------

CHANGE = "valid_from date, gone boolean, step bigint, version string"
MERGE_SCHEMA = "version string, extract date, upcoming date, merged_at timestamp"


def _changes(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """What each extract shows otherwise than the one before it: an object's new state, or
    that it is ``gone``. A merge settles the changes of its own extract and of the upcoming
    one; for each of these dates the newest merge counts."""
    data = read_if_exists(spark, f"{table}/data", lambda p: spark.read.schema(f"{schema}, {CHANGE}").parquet(p))
    if data is None:
        return spark.createDataFrame([], f"{schema}, {CHANGE}")
    settled = (read_records(spark, f"{table}/{_RECORDS}", MERGE_SCHEMA)
               .withColumn("valid_from", F.explode(F.array("extract", "upcoming"))).where("valid_from IS NOT NULL")
               .groupBy("valid_from").agg(F.max_by("version", "merged_at").alias("version")))
    return data.join(F.broadcast(settled), ["version", "valid_from"], "left_semi")  # one row for each extract


def read_object_history(spark: SparkSession, table: str, schema: str = SCHEMAS["area_objects"]) -> DataFrame:
    """One row per object and state: ``valid_from`` is the first extract that shows it and
    ``valid_to`` the next one that doesn't (NULL: it is current)."""
    of_object = Window.partitionBy("id").orderBy("valid_from")
    return (_changes(spark, table, schema).withColumn("valid_to", F.lead("valid_from").over(of_object)).where("NOT gone")
            .select(*_columns(schema), "valid_from", "valid_to"))


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _looks(columns: list[str]) -> Column:
    """A hash of all columns, never 0. Hashing passes over NULLs, so their places are hashed too."""
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns)).bitwiseOR(F.lit(1))


def _differences(objects: DataFrame, before: DataFrame, day: Column, columns: list[str]) -> DataFrame:
    """The ``objects`` of ``day`` that ``before`` (``id``, ``looks``) doesn't show alike, and those gone since."""
    now = objects.select(*columns, _looks(columns).alias("_now"))
    old = before.select(F.col("id").alias("_id"), F.col("looks").alias("_old"))
    step = F.coalesce("_now", F.lit(0)).bitwiseXOR(F.coalesce("_old", F.lit(0)))
    return (now.join(old, F.col("id") == F.col("_id"), "full_outer").withColumn("step", step).where("step <> 0")
            .select(F.coalesce("id", "_id").alias("id"), *(c for c in columns if c != "id"), day.alias("valid_from"),
                    F.isnull("_now").alias("gone"), "step"))


def merge_extract(extract: DataFrame, day: _dt.date, table: str, schema: str = SCHEMAS["area_objects"]) -> None:
    """Merge the object extract of ``day`` into the history at ``table``, in whatever order
    extracts arrive; the same extract again changes nothing.

    Only changes are written. Each keeps the bits in which the object's hash differs from the
    one before, so all its changes up to a date give its hash on that date: a merge reads two
    numbers for each known state, never the states themselves. An extract that comes late also
    settles anew what the upcoming one changes. Both appear with the merge's record, so a
    stopped merge changes nothing."""
    spark, columns = extract.sparkSession, _columns(schema)
    known = read_records(spark, f"{table}/{_RECORDS}", MERGE_SCHEMA)
    upcoming = known.where(F.col("extract") > F.lit(day)).agg(F.min("extract")).first()[0]
    before = (_changes(spark, table, schema).where(F.col("valid_from") < F.lit(day))
              .groupBy("id").agg(F.bit_xor("step").alias("looks")).where("looks <> 0"))
    changes = _differences(extract, before, F.lit(day), columns)
    if upcoming is not None:
        then = F.lit(upcoming)
        shown = read_object_history(spark, table, schema).where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        changes = changes.unionByName(_differences(shown, extract.select("id", _looks(columns).alias("looks")), then, columns))
    version = uuid.uuid4().hex
    changes.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", "valid_from").parquet(f"{table}/data")
    merged_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    append_record(spark, f"{table}/{_RECORDS}", (version, day, upcoming, merged_at), MERGE_SCHEMA)
