"""Weekly trend per area: the company's session users and new objects per week.

Sessions are reduced to distinct (company, week, user) and objects to counts
per (area, week, kind) before either meets the area x week spine, which is
generated per area row by ``explode(sequence(...))``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import add_months_clamped, iso_week_key, monday_of, sunday_of, sunday_week_key
from tenantlens.operators.activity import active_users_by_period, in_day_range
from tenantlens.operators.hierarchy import registered_areas, snapshot_areas
from tenantlens.operators.logins import session_users
from tenantlens.operators.spines import step_spine
from tenantlens.plans.common import resolve_as_of
from tenantlens.sources.tables import SourceTables

KINDS = config.SNAPSHOT_KINDS
TREND_COLUMNS = ["company_id", "company_name", "area_id", "area_name", "week_start", "users",
                 "markers", "machines", "measurements", "simulations"]


def _py_week_start(day: _dt.date, sunday: bool) -> _dt.date:
    back = (day.weekday() + 1) % 7 if sunday else day.weekday()
    return day - _dt.timedelta(days=back)


def _weekly_trend(t: SourceTables, rows: DataFrame, as_of: _dt.date, sunday: bool) -> DataFrame:
    first = _py_week_start(add_months_clamped(as_of, -12), sunday)
    last = _py_week_start(as_of, sunday)
    bucket = sunday_of if sunday else monday_of
    window_end = last + _dt.timedelta(days=6)

    sessions = session_users(t.logs_between(first, window_end), None)
    users = (sessions.select("company_id", "company_user_id", bucket(F.to_date("created_at")).alias("wk"))
             .distinct().groupBy("company_id", "wk").agg(F.count("*").alias("users")))
    objects = (t.area_objects.where(in_day_range("created_at", first, window_end) & F.col("kind").isin(*KINDS))
               .groupBy(F.col("plant_area_id").alias("area_id"), bucket(F.to_date("created_at")).alias("wk"))
               .agg(*[F.nullif(F.count_if(F.col("kind") == k), F.lit(0)).alias(f"{k}s") for k in KINDS]))
    spine = step_spine(rows, first, last, 7, "wk")
    out = (spine.join(users, ["company_id", "wk"], "left")
           .join(objects, ["area_id", "wk"], "left"))
    label = F.date_add(F.col("wk"), 1) if sunday else F.col("wk")
    return out.withColumn("week_start", label).select(*TREND_COLUMNS)


def build_weekly_trend(t: SourceTables, as_of) -> DataFrame:
    """Area (registered and recovered) x Monday week over the year to ``as_of``."""
    rows = (snapshot_areas(t.companies, t.plants, t.plant_areas, t.company_users, t.area_objects,
                           recovered_name="plant", with_plant=True)
            .select("company_id", "company_name", "area_id", "area_name"))
    return _weekly_trend(t, rows, as_of, sunday=False)


def weekly_trend(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_weekly_trend(t, resolve_as_of(t, as_of))


def build_weekly_trend_sunday(t: SourceTables, as_of) -> DataFrame:
    """Registered area x Sunday-start week, labelled by the Monday after the Sunday."""
    rows = registered_areas(t.companies, t.plants, t.plant_areas).select(
        "company_id", "company_name", "area_id", "area_name")
    return _weekly_trend(t, rows, as_of, sunday=True)


def weekly_trend_sunday(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_weekly_trend_sunday(t, resolve_as_of(t, as_of))


def build_week_keys(t: SourceTables) -> DataFrame:
    """ISO key, Sunday key and Monday for every distinct log date."""
    days = t.company_logs.select(F.to_date("created_at").alias("day")).distinct()
    return days.select("day", iso_week_key(F.col("day")).alias("iso_key"),
                       sunday_week_key(F.col("day")).alias("sunday_key"),
                       monday_of(F.col("day")).alias("monday"))


def week_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_week_keys(SourceTables.from_folder(spark, source_dir))


def build_active_users_by_period(t: SourceTables, grain: str = "week") -> DataFrame:
    """Distinct session users per company and Monday week or month, all history."""
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    return active_users_by_period(session_users(t.company_logs, None), grain)


def active_users_by_week_or_month(spark: SparkSession, source_dir: str, grain: str = "week") -> DataFrame:
    return build_active_users_by_period(SourceTables.from_folder(spark, source_dir), grain)
