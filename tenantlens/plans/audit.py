"""Tenant audit trail and request exports.

The tenant's own requests are cut at the scan (company and date filters);
logins, which carry no company, are matched to the tenant's users by payload
e-mail. Names are looked up with equi-joins whose second condition checks that
the payload agrees with the id column.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import parse_date_value
from tenantlens.functions.labels import decode_platform
from tenantlens.functions.payload import normalized_email, payload_id, payload_text
from tenantlens.functions.requests import describe_request
from tenantlens.operators.joins import join_known
from tenantlens.operators.monthly import shifted
from tenantlens.plans.common import default_tenant, log_date_range
from tenantlens.session import materialize, scratch_path
from tenantlens.sources.files import csv_sink
from tenantlens.sources.lookups import checked_broadcast
from tenantlens.sources.tables import SourceTables

AUDIT_COLUMNS = ["company_id", "company_name", "plant_id", "plant_name", "area_id", "area_name", "user_id",
                 "user_name", "platform", "operation", "request", "time"]


def with_target_names(logs: DataFrame, plants: DataFrame, areas: DataFrame) -> DataFrame:
    """Adds plant_name and area_name where the id column equals the payload's id,
    and the request description."""
    p = plants.select(F.col("id").alias("_pid"), F.col("name").alias("plant_name"))
    a = areas.select(F.col("id").alias("_aid"), F.col("name").alias("area_name"))
    rp = F.col("request_parameters")
    # Only ids that the payload confirms are looked up; most requests have none.
    confirmed = lambda key: F.when(payload_id(rp, key) == F.col(key), F.col(key))
    out = logs.withColumns({"_plant": confirmed("plant_id"), "_area": confirmed("plant_area_id")})
    out = join_known(join_known(out, p, "_plant", "_pid", "id"), a, "_area", "_aid", "id")
    return (out.withColumn("request", describe_request(rp, F.col("plant_name"), F.col("area_name")))
            .drop("_plant", "_area"))


def _tenant_requests(t: SourceTables, company_id: int, start: _dt.date, end: _dt.date, shift_hours: int) -> DataFrame:
    """The tenant's requests united with logins by the tenant's users, with
    ``time`` on the shifted clock and its date in [start, end]."""
    logs = t.logs_between(start, end, shift_hours)
    own = logs.where(F.col("company_id") == company_id)
    tenant_users = (t.company_users.where((F.col("company_id") == company_id) & F.col("email").isNotNull())
                    .select(normalized_email(F.col("email")).alias("_key"), F.col("company_id").alias("_cid")))
    logins = (logs.where(F.col("url") == config.LOGIN_URL)
              .withColumn("_key", normalized_email(payload_text(F.col("request_parameters"), "email")))
              .join(tenant_users, "_key")
              .withColumn("company_id", F.col("_cid"))
              .drop("_key", "_cid"))
    return own.unionByName(logins).withColumn("time", shifted("created_at", shift_hours))


def build_audit_rows(t: SourceTables, company_id: int, start, end, shift_hours: int = config.CLOCK_SHIFT_HOURS,
                     platforms: dict | None = None) -> DataFrame:
    """Audit rows with both the url and the operation text, before de-duplication."""
    rows = _tenant_requests(t, company_id, start, end, shift_hours)
    users = (t.company_users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
             .where(~F.col("user_name").contains(config.STAFF_NAME_TAG)))
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    dictionary = checked_broadcast(t.endpoints.select("url", F.col("operation_details").alias("operation"),
                                                      F.col("scope").alias("endpoint_scope")), key="url")
    named = with_target_names(rows, t.plants, t.plant_areas)
    return (named.join(users, named.company_user_id == users.user_id)
            .join(companies, "company_id", "left")
            .join(dictionary, "url", "left")
            .withColumn("area_id", F.col("plant_area_id"))
            .withColumn("platform", decode_platform(F.col("platform"), platforms or config.PLATFORM_NAMES,
                                                    unknown=None, others_as_digits=False)))


def build_audit_trail(t: SourceTables, company_id: int, start, end, shift_hours: int = config.CLOCK_SHIFT_HOURS,
                      platforms: dict | None = None) -> DataFrame:
    """A tenant's requests and its users' logins with names, platform, operation
    text and request description; identical rows once, ordered by time."""
    rows = build_audit_rows(t, company_id, start, end, shift_hours, platforms)
    return rows.select(*AUDIT_COLUMNS).distinct().orderBy("time")


def _params(t: SourceTables, company_id, start, end):
    cid = int(company_id) if company_id is not None else default_tenant(t)
    if start is None or end is None:
        first, last = log_date_range(t)
        start = start if start is not None else first - _dt.timedelta(days=1)
        end = end if end is not None else last
    return cid, parse_date_value(start), parse_date_value(end)


def audit_trail(spark: SparkSession, source_dir: str, company_id=None, start=None, end=None,
                out_dir: str | None = None) -> DataFrame:
    """The tenant audit trail on a clock nine hours back (default tenant: lowest
    company id; default range: the whole log).

    Writes the two CSV copies the customer receives (see ``write_audit_copies``)
    under ``out_dir``, or a new folder in the shared working folder, and
    returns the trail."""
    t = SourceTables.from_folder(spark, source_dir)
    rows = materialize(build_audit_rows(t, *_params(t, company_id, start, end)))
    write_audit_copies(rows, out_dir or scratch_path(spark, "audit_trail"))
    return rows.select(*AUDIT_COLUMNS).distinct().orderBy("time")


def audit_trail_unshifted(spark: SparkSession, source_dir: str, company_id=None, start=None, end=None) -> DataFrame:
    """The tenant audit trail on the stored clock, decoding four platforms."""
    t = SourceTables.from_folder(spark, source_dir)
    return build_audit_trail(t, *_params(t, company_id, start, end), shift_hours=0,
                             platforms=config.PLATFORM_NAMES_EXTENDED)


def write_audit_copies(rows: DataFrame, out_dir: str) -> dict:
    """Write audit rows (from ``build_audit_rows``) as CSV twice: with the
    operation text, and with the url in its place followed by the endpoint
    dictionary's columns. Each copy holds identical rows once, ordered by time.
    Pass materialized rows (``session.materialize``) when the trail is also
    used otherwise, so the log is scanned once."""
    with_operation = rows.select(*AUDIT_COLUMNS).distinct().orderBy("time")
    url_columns = [c if c != "operation" else "url" for c in AUDIT_COLUMNS]
    with_url = (rows.select(*url_columns, "endpoint_scope", F.col("operation").alias("operation_details"))
                .distinct().orderBy("time"))
    paths = {"operation": os.path.join(out_dir, "audit_trail"), "url": os.path.join(out_dir, "audit_trail_url")}
    csv_sink(with_operation, paths["operation"])
    csv_sink(with_url, paths["url"])
    return paths


def export_audit_trail(spark: SparkSession, source_dir: str, out_dir: str, company_id=None, start=None, end=None,
                       shift_hours: int = config.CLOCK_SHIFT_HOURS) -> dict:
    """Write both CSV copies of a tenant's audit trail under ``out_dir``."""
    t = SourceTables.from_folder(spark, source_dir)
    rows = materialize(build_audit_rows(t, *_params(t, company_id, start, end), shift_hours=shift_hours))
    return write_audit_copies(rows, out_dir)


def build_describe_request(t: SourceTables) -> DataFrame:
    """Per distinct request id: the readable description of its target."""
    logs = t.company_logs.select("id", "plant_id", "plant_area_id", "request_parameters").dropDuplicates(["id"])
    return with_target_names(logs, t.plants, t.plant_areas).select("id", F.col("request").alias("description"))


def request_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_describe_request(SourceTables.from_folder(spark, source_dir))


def build_tenant_usage_export(t: SourceTables, company_id: int, start, end) -> DataFrame:
    """Raw request rows of one tenant in [start, end] with user names."""
    logs = t.logs_between(start, end).where(F.col("company_id") == company_id).dropDuplicates(["id"])
    users = t.company_users.select(F.col("id").alias("_user"), F.col("name").alias("user_name"))
    return (join_known(logs, users, "company_user_id", "_user", "id")
            .select("id", F.col("created_at").alias("time"), F.col("company_user_id").alias("user_id"),
                    "user_name", "platform", "url", "request_parameters"))


def tenant_usage_export(spark: SparkSession, source_dir: str, company_id=None, start=None, end=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    cid, s, e = _params(t, company_id, start, end)
    return build_tenant_usage_export(t, cid, s, e)
