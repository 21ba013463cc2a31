"""Delivering reports: CSV for spreadsheet users, atomic dataset publication,
the dashboard refresh run, the nightly usage reports and the nightly CRM chain."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.crm import widen_custom_fields
from tenantlens.operators.hierarchy import area_rows
from tenantlens.plans import crm, daily, labels, mart, snapshot, weekly
from tenantlens.plans.common import resolve_as_of, resolve_run_date
from tenantlens.session import materialize, scratch_path
from tenantlens.sources.files import csv_scan, csv_sink, publish_set, publish_table, read_published
from tenantlens.sources.tables import SourceTables

ACTIVITY_LOG_SCHEMA = "user_id bigint, login_date date, platform string, notice_checks bigint"
STATUS_SCHEMA = "step int, dataset string, status string, version string, error string"


def export_csv_report(report: DataFrame, path: str, schema: str, mode: str = "overwrite", quote_all: bool = False,
                      bom: bool = False, multiline: bool = True) -> DataFrame:
    """Write ``report`` as CSV and return it read back with ``schema``. Without line
    breaks in its fields (``multiline`` off), large files are read in pieces."""
    csv_sink(report, path, mode=mode, quote_all=quote_all, bom=bom)
    return csv_scan(report.sparkSession, path, schema, multiline)


def report_csv_export(spark: SparkSession, source_dir: str, out_path: str | None = None, bom: bool = False,
                      quote_all: bool = False) -> DataFrame:
    """The user activity log written as CSV for spreadsheet users, read back."""
    t = SourceTables.from_folder(spark, source_dir)
    report = daily.build_user_activity_log(t, resolve_as_of(t))
    return export_csv_report(report, out_path or scratch_path(spark, "user_activity_log_csv"),
                             ACTIVITY_LOG_SCHEMA, quote_all=quote_all, bom=bom, multiline=False)


def build_company_activity_summary(t: SourceTables) -> DataFrame:
    """Per company: distinct requests and the last request date (0 and NULL when none)."""
    per_company = (t.company_logs.where(F.col("company_id").isNotNull())
                   .select("company_id", "id", F.to_date("created_at").alias("day")).distinct()
                   .groupBy("company_id").agg(F.count("*").alias("requests"), F.max("day").alias("last_request_date")))
    return (t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
            .join(per_company, "company_id", "left")
            .select("company_id", "company_name", F.coalesce("requests", F.lit(0)).alias("requests"),
                    "last_request_date"))


def publish_dataset(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the company activity summary as a dashboard dataset (atomic
    replacement) and return the version readers now see."""
    t = SourceTables.from_folder(spark, source_dir)
    target = target or scratch_path(spark, "company_activity_dataset")
    publish_table(build_company_activity_summary(t), target)
    return read_published(spark, target)


def run_publish_steps(spark: SparkSession, steps, stop_on_failure: bool) -> DataFrame:
    """Run (name, build, target) steps in order, publishing each result; returns a status table."""
    status = []
    failed = False
    for i, (name, build, target) in enumerate(steps, start=1):
        if failed and stop_on_failure:
            status.append((i, name, "skipped", None, None))
            continue
        try:
            version = publish_table(build(), target)
            status.append((i, name, "published", version, None))
        except Exception as exc:  # a failed step is recorded; the run policy decides what follows
            failed = True
            status.append((i, name, "failed", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def all_published(status: DataFrame) -> DataFrame:
    """``status``, or an error if a step failed, so that whoever scheduled the run learns of it."""
    failed = [f"{r.dataset}: {r.error}" for r in status.where("status = 'failed'").collect()]
    if failed:
        raise RuntimeError("not published: " + "; ".join(failed))
    return status


def dashboard_refresh(spark: SparkSession, source_dir: str, target_dir: str | None = None, as_of=None) -> DataFrame:
    """Compute and publish the access snapshot, then the weekly trend; a failure
    of the first does not stop the second, but fails the run at its end. Returns one status
    row per dataset."""
    target_dir = target_dir or scratch_path(spark, "dashboards")
    # One catalog for both steps: the newest log date is found once and shared.
    t = SourceTables.from_folder(spark, source_dir)
    steps = [
        ("access_snapshot", lambda: snapshot.access_snapshot_of(t, as_of),
         os.path.join(target_dir, "access_snapshot")),
        ("weekly_trend", lambda: weekly.build_weekly_trend(t, resolve_as_of(t, as_of)),
         os.path.join(target_dir, "weekly_trend")),
    ]
    return all_published(run_publish_steps(spark, steps, stop_on_failure=False))


def crm_sync_chain(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export companies, then CRM customers, deals and actions, each published
    for dashboards (custom fields widened to one text column per field name,
    since dashboards read flat tables); the chain stops at the first failure,
    which fails the run. Actions take their deal's customer and
    company from the deal table the previous step published, so the deals are
    flattened once. Returns one status row per step."""
    target_dir = target_dir or scratch_path(spark, "crm_datasets")
    t = SourceTables.from_folder(spark, source_dir)
    deals_target = os.path.join(target_dir, "deals")
    steps = [
        ("companies", lambda: snapshot.company_directory(spark, source_dir), os.path.join(target_dir, "companies")),
        ("crm_customers", lambda: widen_custom_fields(crm.flatten_customers(t.crm_customers, t.crm_id_map,
                                                                            t.companies)),
         os.path.join(target_dir, "customers")),
        ("crm_deals", lambda: widen_custom_fields(crm.flatten_deals(t.crm_deals, t.crm_id_map, t.companies)),
         deals_target),
        ("crm_actions", lambda: crm.flatten_actions(t.crm_actions, read_published(spark, deals_target)),
         os.path.join(target_dir, "actions")),
    ]
    return all_published(run_publish_steps(spark, steps, stop_on_failure=True))


def usage_report_builders(t: SourceTables, as_of, run_date) -> dict:
    """The nightly usage reports by name, all for the same dates and from the same tables."""
    transfers = materialize(daily.transfer_counts(t, run_date))  # one read of the log for both reports
    return {
        "user_activity_log": lambda: daily.build_user_activity_log(t, as_of),
        "user_login_days": lambda: daily.build_user_login_days(t, as_of),
        "user_accounts": lambda: daily.build_user_accounts(t, run_date),
        "account_growth_daily": lambda: daily.build_account_growth_daily(t, run_date),
        "object_master": lambda: daily.build_object_master(t),
        "area_master": lambda: area_rows(t.companies, t.plants, t.plant_areas, keep_empty=True),
        "area_calendar": lambda: daily.build_area_calendar(t, run_date),
        "object_activity_daily": lambda: daily.build_object_activity_daily(t, as_of),
        "area_transfers_daily": lambda: daily.build_area_transfers_daily(t, run_date, transfers),
        "company_transfers_daily": lambda: daily.build_company_transfers_daily(t, run_date, transfers),
        "color_label_master": lambda: labels.build_color_label_master(t),
        "daily_activity_mart": lambda: mart.build_daily_activity_mart(t, as_of, run_date),
    }


def usage_reports_refresh(spark: SparkSession, source_dir: str, target: str | None = None, run_date=None,
                          as_of=None) -> DataFrame:
    """Build all usage reports and publish them at ``target`` as one set, so that dashboards
    never mix the dates of two nights. Any failure fails the run and leaves the former set.
    Returns each dataset written with its number of rows."""
    t = SourceTables.from_folder(spark, source_dir)
    as_of = resolve_as_of(t, as_of)
    builders = usage_report_builders(t, as_of, resolve_run_date(t, run_date, as_of))
    version = publish_set(spark, target or scratch_path(spark, "usage_reports"), builders)
    counts = [spark.read.parquet(f"{version}/{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
              for name in builders]
    return reduce(DataFrame.unionByName, counts)
