"""Usage health checks: staff traffic, platform mix, top endpoints, inactive
accounts and approximate counts for quick dashboards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import month_start
from tenantlens.functions.labels import decode_platform, is_staff_email
from tenantlens.operators.logins import session_users
from tenantlens.plans.common import resolve_as_of
from tenantlens.session import materialize
from tenantlens.sources.tables import SourceTables


def build_staff_share_monthly(t: SourceTables, domain: str = config.STAFF_EMAIL_DOMAIN) -> DataFrame:
    """Per company and month: requests by staff, by unknown users and by the rest.

    Requests are first counted per (company, month, user); only those counts
    meet the user table."""
    per_user = (t.company_logs.where(F.col("company_id").isNotNull())
                .select("company_id", month_start(F.to_date("created_at")).alias("month"), "company_user_id", "id")
                .distinct()
                .groupBy("company_id", "month", "company_user_id").agg(F.count("*").alias("n")))
    users = t.company_users.select(F.col("id").alias("company_user_id"), F.col("email"), F.lit(True).alias("known"))
    joined = per_user.join(users, "company_user_id", "left")
    staff = F.coalesce(is_staff_email(F.col("email"), domain), F.lit(False))
    unknown = F.col("known").isNull()
    return joined.groupBy("company_id", "month").agg(
        F.sum(F.when(~unknown & staff, F.col("n")).otherwise(0)).alias("staff_requests"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_requests"),
        F.sum(F.when(~unknown & ~staff, F.col("n")).otherwise(0)).alias("other_requests"))


def staff_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_staff_share_monthly(SourceTables.from_folder(spark, source_dir))


def build_platform_mix_daily(t: SourceTables) -> DataFrame:
    """Distinct requests per company, day and decoded platform (NULL company kept)."""
    platform = decode_platform(F.col("platform"), config.PLATFORM_NAMES_EXTENDED)
    return (t.company_logs.select("company_id", F.to_date("created_at").alias("day"),
                                  platform.alias("platform"), "id").distinct()
            .groupBy("company_id", "day", "platform").agg(F.count("*").alias("requests")))


def platform_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_platform_mix_daily(SourceTables.from_folder(spark, source_dir))


def build_top_endpoints_monthly(t: SourceTables, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs of each month (ties broken by URL).

    Counts are aggregated per (month, url) first; the ranking window then sees
    one row per URL and month only."""
    counts = (t.company_logs.select(month_start(F.to_date("created_at")).alias("month"), "url", "id").distinct()
              .groupBy("month", "url").agg(F.count("*").alias("requests")))
    w = Window.partitionBy("month").orderBy(F.col("requests").desc(), F.col("url").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "url", "requests"))


def top_endpoints_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_top_endpoints_monthly(SourceTables.from_folder(spark, source_dir))


def build_inactive_accounts(t: SourceTables, as_of: _dt.date, days: int = 90,
                            domain: str = config.STAFF_EMAIL_DOMAIN) -> DataFrame:
    """Non-staff users (NULL e-mail kept) without a session in the ``days``
    days ending at ``as_of``, with their latest session date before that."""
    upto = t.company_logs.where(F.col("created_at") < F.lit(
        _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz"))
    last = (session_users(upto, None)
            .groupBy("company_id", F.col("company_user_id").alias("user_id"))
            .agg(F.max(F.to_date("created_at")).alias("last_session")))
    users = (t.company_users.where(~F.coalesce(is_staff_email(F.col("email"), domain), F.lit(False)))
             .select("company_id", F.col("id").alias("user_id")))
    cutoff = as_of - _dt.timedelta(days=days - 1)
    return (users.join(last, ["company_id", "user_id"], "left")
            .where(F.col("last_session").isNull() | (F.col("last_session") < F.lit(cutoff)))
            .select("company_id", "user_id", "last_session"))


def inactive_accounts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_inactive_accounts(t, resolve_as_of(t, as_of))


def build_approx_monthly_active_users(t: SourceTables, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct session users per company and month.

    Large groups use a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), which merges per task and never ships user ids. Groups whose
    estimate is under ``exact_below`` are recounted exactly, so small counts are
    exact; only their (company, month, user) keys are shuffled.
    """
    sessions = session_users(t.company_logs, None).select(
        "company_id", "company_user_id", month_start(F.to_date("created_at")).alias("month"))
    # One row per company and month; materialized so that choosing the small
    # groups and attaching their exact counts reuse it instead of re-reading the log.
    est = materialize(sessions.groupBy("company_id", "month").agg(
        F.approx_count_distinct("company_user_id", rsd).alias("estimate")))
    small = est.where(F.col("estimate") < exact_below).select("company_id", "month")
    exact = (sessions.join(small, ["company_id", "month"], "left_semi").distinct()
             .groupBy("company_id", "month").agg(F.count("*").alias("exact")))
    return (est.join(exact, ["company_id", "month"], "left")
            .select("company_id", "month",
                    F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("users_estimate")))


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_monthly_active_users(SourceTables.from_folder(spark, source_dir))


def build_approx_daily_request_quantiles(t: SourceTables, accuracy: int = 10000) -> DataFrame:
    """Per company: approximate 50th, 90th and 99th percentiles of its daily
    request counts (days with requests only).

    Daily counts are one row per company-day; ``percentile_approx`` keeps a
    mergeable sketch per company whose rank error is about 1/``accuracy``."""
    daily = (t.company_logs.where(F.col("company_id").isNotNull())
             .select("company_id", F.to_date("created_at").alias("day"), "id").distinct()
             .groupBy("company_id", "day").agg(F.count("*").alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("company_id").agg(q.alias("q"))
            .select("company_id", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def approx_daily_request_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_daily_request_quantiles(SourceTables.from_folder(spark, source_dir))
