"""Engagement trends for customer success and dashboards.

* Login streaks: per user, login days over the trailing year, the longest run
  of consecutive login days and the run still going at the report date, to
  tell habitual users from occasional ones. Logins are matched to non-staff
  users by payload e-mail (as in the monthly scorecard) and reduced to
  distinct user-days before any window, so the per-user window holds at most
  one row per day of the period.
* Object lifecycle by month: per company, kind and month, objects created,
  last edited and soft-deleted, from one scan of the objects.
* Dwell time: per company and month, the visits of its users and how long they lasted.
* Retention: of the users registered in a month, the share still active one, two and
  more months later.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.dates import minutes_of, month_start, months_after
from tenantlens.functions.labels import is_staff_email, percent_one_decimal
from tenantlens.operators.activity import consecutive_runs, visits
from tenantlens.operators.logins import session_users
from tenantlens.operators.monthly import login_days
from tenantlens.operators.objects import lifecycle_flags
from tenantlens.plans.common import resolve_as_of
from tenantlens.plans.daily import trailing_year
from tenantlens.sources.tables import SourceTables

STREAK_COLUMNS = ["company_id", "user_id", "login_days", "longest_streak", "longest_streak_end",
                  "current_streak", "last_login"]


def build_login_streaks(t: SourceTables, as_of) -> DataFrame:
    """Per non-staff user with a login in [as_of - 1 year, as_of]: login days,
    the longest run of consecutive login days (the latest such run when tied)
    and its last day, the run that includes ``as_of`` (0 when the user did not
    log in on ``as_of``), and the last login date."""
    first, last = trailing_year(as_of)
    days = login_days(t.logs_between(first, last), t.company_users, first, last + _dt.timedelta(days=1))
    runs = consecutive_runs(days, ["company_id", "user_id"])
    return (runs.groupBy("company_id", "user_id")
            .agg(F.sum("run_days").cast("bigint").alias("login_days"),
                 F.max("run_days").alias("longest_streak"),
                 F.max(F.struct("run_days", "run_end")).getField("run_end").alias("longest_streak_end"),
                 F.coalesce(F.max(F.when(F.col("run_end") == F.lit(as_of), F.col("run_days"))), F.lit(0))
                 .cast("bigint").alias("current_streak"),
                 F.max("run_end").alias("last_login"))
            .select(*STREAK_COLUMNS))


def login_streaks(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_login_streaks(t, resolve_as_of(t, as_of))


def build_object_lifecycle_monthly(t: SourceTables) -> DataFrame:
    """Per company, kind and month with any event: objects created in the
    month, objects whose last edit (updated and not deleted, as in the
    lifecycle counts) falls in it, and objects soft-deleted in it. Objects in
    areas outside the plant hierarchy have no company and are left out.

    Each object yields one row per event it has (at most three), tagged with
    the event's month; one grouped aggregate counts them."""
    areas = t.plant_areas.select(F.col("id").alias("plant_area_id"), "plant_id")
    plants = t.plants.select(F.col("id").alias("plant_id"), "company_id")
    objs = lifecycle_flags(t.area_objects.select("kind", "plant_area_id", "created_at", "updated_at", "deleted_at",
                                                 "position_x"))
    events = F.array_compact(F.array(
        F.struct(F.lit("created").alias("event"), month_start(F.to_date("created_at")).alias("month")),
        F.when(F.col("is_updated"), F.struct(F.lit("edited").alias("event"),
                                             month_start(F.to_date("updated_at")).alias("month"))),
        F.when(F.col("is_deleted"), F.struct(F.lit("deleted").alias("event"),
                                             month_start(F.to_date("deleted_at")).alias("month")))))
    return (objs.join(areas, "plant_area_id").join(plants, "plant_id")
            .select("company_id", "kind", F.inline(events))
            .groupBy("company_id", "kind", "month")
            .agg(F.count_if(F.col("event") == "created").alias("created"),
                 F.count_if(F.col("event") == "edited").alias("edited"),
                 F.count_if(F.col("event") == "deleted").alias("deleted")))


def object_lifecycle_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_object_lifecycle_monthly(SourceTables.from_folder(spark, source_dir))


def build_dwell_time(t: SourceTables, gap: _dt.timedelta) -> DataFrame:
    """Per company and month with a visit: distinct users, visits and their summed minutes.

    A visit is a series of one user's requests in a company, none more than ``gap`` after the
    one before. It lasts from the first to the last and belongs to the month it starts in.
    Repeated requests change nothing, so the log isn't de-duplicated first."""
    requests = (t.company_logs.where(F.col("company_id").isNotNull() & F.col("company_user_id").isNotNull())
                .select("company_id", "company_user_id", "created_at"))
    # One row per user and month first, so that a company's users are counted without a distinct.
    by_user = (visits(requests, gap)
               .groupBy("company_id", "company_user_id", month_start(F.to_date("started")).alias("month"))
               .agg(F.count("*").alias("visits"), F.sum(F.col("ended") - F.col("started")).alias("stay")))
    return by_user.groupBy("company_id", "month").agg(
        F.count("*").alias("users"), F.sum("visits").alias("visits"), minutes_of(F.sum("stay")).alias("dwell_minutes"))


def dwell_time_monthly(spark: SparkSession, source_dir: str, gap_minutes: float = 30) -> DataFrame:
    """How long users stay in the application, per company and month."""
    return build_dwell_time(SourceTables.from_folder(spark, source_dir), _dt.timedelta(minutes=gap_minutes))


def build_retention_cohorts(t: SourceTables, as_of: _dt.date) -> DataFrame:
    """Per month of registration and each month since, up to ``as_of``: the cohort's users,
    those with a session in that month and their share in percent. Vendor staff is left out.

    The log is read once and reduced to each user's active months before it meets the users."""
    until = F.lit(_dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz")
    users = (t.company_users.where((F.col("created_at") < until) & ~F.coalesce(is_staff_email(F.col("email")), F.lit(False)))
             .select(F.col("id").alias("company_user_id"), "company_id", month_start(F.to_date("created_at")).alias("cohort")))
    months = (session_users(t.company_logs).where(F.col("created_at") < until)
              .select("company_id", "company_user_id", month_start(F.to_date("created_at")).alias("month")).distinct())
    active = (months.join(users, ["company_id", "company_user_id"]).where(F.col("month") >= F.col("cohort"))
              .groupBy("cohort", months_after(F.col("month"), F.col("cohort")).alias("month_no"))
              .agg(F.count("*").alias("active_users")))
    since = F.sequence(F.lit(0), months_after(F.lit(as_of), F.col("cohort")))
    cohorts = users.groupBy("cohort").agg(F.count("*").alias("cohort_users")).withColumn("month_no", F.explode(since))
    return (cohorts.join(active, ["cohort", "month_no"], "left").fillna(0, subset=["active_users"])
            .select("cohort", "month_no", "cohort_users", "active_users",
                    percent_one_decimal(F.col("active_users"), F.col("cohort_users")).alias("retention_pct")))


def retention_cohorts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_retention_cohorts(t, resolve_as_of(t, as_of))
