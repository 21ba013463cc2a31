"""Declared schemas of the source extracts and a catalog that loads them.

Every table is read with its declared schema so that a drifting extract fails
loudly instead of silently changing types. Reads are lazy: Catalyst prunes the
columns and pushes the filters of each report into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REF = "struct<id:bigint,name:string>"
CUSTOM = ("array<struct<name:string,value:string,text:string,number:bigint,"
          "decimalNumber:double,selectedValue:string>>")

SCHEMAS = {
    "companies": "id bigint, name string, created_at timestamp_ntz",
    "plants": "id bigint, company_id bigint, name string",
    "plant_areas": "id bigint, plant_id bigint, name string",
    "company_users": "id bigint, company_id bigint, name string, email string, created_at timestamp_ntz",
    "company_logs": ("id bigint, company_id bigint, company_user_id bigint, plant_id bigint, "
                     "plant_area_id bigint, platform int, url string, request_parameters string, "
                     "created_at timestamp_ntz"),
    "area_objects": ("id bigint, kind string, plant_area_id bigint, company_user_id bigint, name string, "
                     "platform int, created_at timestamp_ntz, updated_at timestamp_ntz, "
                     "deleted_at timestamp_ntz, position_x double, data string"),
    "color_labels": ("id bigint, category string, company_id bigint, color string, "
                     "names array<struct<language:string,name:string>>"),
    "endpoints": "url string, scope string, operation_details string",
    "crm_customers": ("id bigint, name string, address string, telNo string, webUrl string, "
                      "employee bigint, closingMonth int, createdAt string, updatedAt string, "
                      f"capital bigint, ownerRole string, customerCustoms {CUSTOM}"),
    "crm_id_map": "company_name string, customer_id bigint",
    "crm_deals": ("id bigint, name string, dealCode string, amount bigint, closingLeadtime int, "
                  "fromEmail string, memo string, createdAt string, updatedAt string, reason string, "
                  "totalCost bigint, totalProfit bigint, expectedContractDate string, "
                  f"dealType {REF}, customer {REF}, phase {REF}, "
                  "phaseStayDays array<struct<name:string,stayDays:int>>, "
                  f"product {REF}, probability {REF}, channel {REF}, user {REF}, dealCustoms {CUSTOM}"),
    "crm_pages": "id bigint, fetch_id bigint, resource string, page int, status int, body string, fetched_at timestamp_ntz",
    "crm_actions": ("id bigint, startDatetime string, createdAt string, updatedAt string, "
                    "endDatetime string, active boolean, syncCalendar boolean, preNote string, "
                    f"result string, extraResult string, pattern {REF}, deal {REF}, purpose {REF}, "
                    f"creator {REF}, invitees array<struct<name:string>>"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class SourceTables:
    """Named source DataFrames, loaded lazily from a folder or given directly.

    ``SourceTables.from_folder(spark, path)`` reads Parquet extracts;
    ``SourceTables(spark, {"companies": df, ...})`` wraps frames built in memory.
    """

    def __init__(self, spark: SparkSession, frames: dict | None = None, folder: str | None = None,
                 log_table: str | None = None, object_table: str | None = None):
        self.spark = spark
        self.folder = folder
        self.log_table = log_table
        self.object_table = object_table
        self._frames = dict(frames or {})
        # Scalars derived from these tables (newest log date, freshness row),
        # computed once per catalog so that reports sharing it scan once.
        self.memo: dict = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, log_table: str | None = None,
                    object_table: str | None = None) -> "SourceTables":
        """Tables from ``<folder>/<name>.parquet``. With ``log_table`` the request
        log is read from the de-duplicated table partitioned by ``log_date``
        that log ingest writes, so date-bounded reports prune its partitions;
        with ``object_table`` the objects come from the table partitioned by
        ``kind`` that object ingest writes, so reports of some kinds read only
        those partitions."""
        return cls(spark, folder=folder, log_table=log_table, object_table=object_table)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
            if name == "company_logs" and self.log_table is not None:
                self._frames[name] = self.spark.read.parquet(self.log_table).select(*columns, "log_date")
            elif name == "area_objects" and self.object_table is not None:
                self._frames[name] = self.spark.read.parquet(self.object_table).select(*columns)
            elif self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            else:
                self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def logs_between(self, first: _dt.date, last: _dt.date, shift_hours: int = 0) -> DataFrame:
        """Requests whose time, moved by ``shift_hours``, falls on a date in
        [first, last]. The bounds are applied to the stored timestamp so they
        reach the scan; over a date-partitioned log table the matching
        ``log_date`` range prunes partitions too."""
        lo = _dt.datetime.combine(first, _dt.time()) - _dt.timedelta(hours=shift_hours)
        hi = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time()) - _dt.timedelta(hours=shift_hours)
        logs = self.company_logs
        bounded = logs.where((F.col("created_at") >= F.lit(lo).cast("timestamp_ntz"))
                             & (F.col("created_at") < F.lit(hi).cast("timestamp_ntz")))
        if "log_date" in logs.columns:
            last_day = (hi - _dt.timedelta(microseconds=1)).date()
            bounded = bounded.where(F.col("log_date").between(F.lit(lo.date()), F.lit(last_day)))
        return bounded

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_frames(self, **frames: DataFrame) -> "SourceTables":
        """A copy whose named tables are replaced by the given frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(self.spark, merged, self.folder, self.log_table, self.object_table)
