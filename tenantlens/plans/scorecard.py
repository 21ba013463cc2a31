"""Monthly scorecard: 23 usage metrics per company and month.

One plan covers any run of months. Logins are reduced to distinct
(company, user, day) once; users and objects to counts per creation month.
Month-over-month ratios take ``lag`` over a dense per-company month spine
(at most a few dozen rows per company), so no window ever sees raw events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import add_months_clamped, calendar_rows, days_in_month, parse_date_value
from tenantlens.functions.labels import percent_half_up
from tenantlens.operators.joins import join_known
from tenantlens.operators.monthly import login_days, monthly_login_measures, monthly_total_and_new
from tenantlens.plans.common import default_tenant, resolve_run_date
from tenantlens.session import scratch_path
from tenantlens.sources.files import publish_table, read_published
from tenantlens.sources.tables import SourceTables

KINDS = config.OBJECT_KINDS
METRICS = config.SCORECARD_METRICS


def last_complete_month(run_date: _dt.date) -> _dt.date:
    return add_months_clamped(run_date.replace(day=1), -1)


def _month_param(t: SourceTables, month) -> _dt.date:
    if month is not None:
        return parse_date_value(month).replace(day=1)
    return last_complete_month(resolve_run_date(t))


def _objects_by_company(t: SourceTables, exclude_staff_host: str | None) -> DataFrame:
    """Objects with the company of their area's plant (unregistered areas drop),
    optionally without those whose creator's e-mail holds the staff host."""
    objs = t.area_objects.select(F.col("id").alias("object_id"), "kind", "plant_area_id", "company_user_id", "created_at")
    areas = t.plant_areas.select(F.col("id").alias("plant_area_id"), F.col("plant_id"))
    plants = t.plants.select(F.col("id").alias("plant_id"), "company_id")
    out = objs.join(areas, "plant_area_id").join(plants, "plant_id")
    if exclude_staff_host:
        creators = t.company_users.select(F.col("id").alias("creator_id"), F.col("email").alias("creator_email"))
        out = (join_known(out, creators, "company_user_id", "creator_id", "object_id")
               .where(~F.coalesce(F.lower(F.col("creator_email")).contains(exclude_staff_host.lower()),
                                  F.lit(False))))
    return out


def scorecard_wide(t: SourceTables, first: _dt.date, last: _dt.date, shift_hours: int = 0,
                   exclude_staff_objects: bool = True,
                   rows: DataFrame | None = None) -> DataFrame:
    """Per company (with a user before the range end) and month in [first, last]:
    all scorecard inputs and the previous month's login measures.

    ``first`` should be one month before the first reported month so that its
    ratios have a previous month.
    """
    end = add_months_clamped(last, 1)
    users = monthly_total_and_new(t.company_users.where(F.col("company_id").isNotNull()), ["company_id"],
                                  "created_at", first, last, shift_hours).withColumnsRenamed(
        {"total": "users_total", "new": "users_new"})
    logins = monthly_login_measures(
        login_days(t.logs_between(first, end - _dt.timedelta(days=1), shift_hours), t.company_users, first, end,
                   shift_hours))
    objs = monthly_total_and_new(_objects_by_company(t, config.STAFF_EMAIL_HOST if exclude_staff_objects else None),
                                 ["company_id", "kind"], "created_at", first, last, shift_hours)
    obj_wide = objs.groupBy("company_id", "month").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("total"))).alias(f"{k}_total") for k in KINDS],
        *[F.sum(F.when(F.col("kind") == k, F.col("new"))).alias(f"{k}_new") for k in KINDS])
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    if rows is not None:  # these companies and months, with or without users
        users = rows.join(users, ["company_id", "month"], "left").fillna(0, subset=["users_total", "users_new"])
    wide = (users.join(companies, "company_id", "inner" if rows is None else "left")
            .join(logins, ["company_id", "month"], "left")
            .join(obj_wide, ["company_id", "month"], "left"))
    counts = ["user_days", "user_weeks", "monthly_users"] + [f"{k}_{s}" for k in KINDS for s in ("total", "new")]
    wide = wide.fillna(0, subset=counts)
    w = Window.partitionBy("company_id").orderBy("month")
    return wide.withColumns({
        "days": days_in_month(F.col("month")),
        "rows": calendar_rows(F.col("month")),
        "prev_month": F.add_months(F.col("month"), -1),
        "prev_user_days": F.lag("user_days").over(w),
        "prev_user_weeks": F.lag("user_weeks").over(w),
        "prev_monthly_users": F.lag("monthly_users").over(w),
    }).withColumns({
        "prev_days": days_in_month(F.col("prev_month")),
        "prev_rows": calendar_rows(F.col("prev_month")),
    })


def metric_values(wide: DataFrame) -> list:
    """The 23 metric values, in order, as DOUBLE columns."""
    def d(name):
        return F.col(name).cast("double")

    values = [
        d("users_total"), d("users_new"),
        F.col("user_days") / F.col("days"),
        percent_half_up(F.col("user_days") * F.col("prev_days"), F.col("prev_user_days") * F.col("days")),
        F.col("user_weeks") / F.col("rows"),
        percent_half_up(F.col("user_weeks") * F.col("prev_rows"), F.col("prev_user_weeks") * F.col("rows")),
        d("monthly_users"),
        percent_half_up(F.col("monthly_users"), F.col("prev_monthly_users")),
    ]
    for k in KINDS:
        values += [d(f"{k}_total"), d(f"{k}_new")]
    values += [F.lit(None).cast("double")] * 5
    return [v.cast("double") for v in values]


def scorecard_long(wide: DataFrame) -> DataFrame:
    """Unpivot the wide frame to (company_id, company_name, month, users_total,
    metric_order, metric, value)."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("metric_order"), F.lit(name).alias("metric"),
                                 value.alias("value"))
                        for i, (name, value) in enumerate(zip(METRICS, metric_values(wide)))])
    return (wide.select("company_id", "company_name", "month", "users_total", F.inline(entries)))


def build_monthly_scorecard(t: SourceTables, month: _dt.date, shift_hours: int = 0,
                            exclude_staff_objects: bool = True) -> DataFrame:
    """Company x 23 metrics for ``month`` (companies with a user by its end)."""
    wide = scorecard_wide(t, add_months_clamped(month, -1), month, shift_hours, exclude_staff_objects)
    return (scorecard_long(wide.where((F.col("month") == F.lit(month)) & (F.col("users_total") > 0)))
            .select("company_id", "company_name", F.col("metric_order").cast("int"), "metric", "value"))


def monthly_scorecard(spark: SparkSession, source_dir: str, month=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_monthly_scorecard(t, _month_param(t, month))


def build_scorecard_display(t: SourceTables, month: _dt.date) -> DataFrame:
    """The monthly scorecard as handed out: Japanese item names and values as text. Ratios are
    whole percent, averages have four decimals, a missing ratio and a zero average read '0'."""
    value, order = F.col("value"), F.col("metric_order")
    text = (F.when(order.isin(4, 6, 8), F.when(value.isNotNull(), F.format_string("%.0f%%", value)).otherwise("0"))
            .when(order.isin(3, 5) & (value != 0), F.format_string("%.4f", value))
            .when(order <= 18, F.coalesce(value, F.lit(0.0)).cast("bigint").cast("string"))
            .otherwise(""))
    names = F.array(*[F.lit(name) for name in config.SCORECARD_ITEMS])
    return build_monthly_scorecard(t, month).select("company_id", "company_name", "metric_order",
                                                    F.element_at(names, order).alias("item"), text.alias("display"))


def scorecard_display(spark: SparkSession, source_dir: str, month=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_scorecard_display(t, _month_param(t, month))


def monthly_scorecard_shifted(spark: SparkSession, source_dir: str, month=None,
                              shift_hours: int = config.CLOCK_SHIFT_HOURS) -> DataFrame:
    """The scorecard on a clock moved by ``shift_hours``, staff-created objects counted."""
    t = SourceTables.from_folder(spark, source_dir)
    return build_monthly_scorecard(t, _month_param(t, month), shift_hours, exclude_staff_objects=False)


def build_scorecard_history(t: SourceTables, run_date: _dt.date, months: int = 12) -> DataFrame:
    """The last ``months`` complete months as one value column each (m01 oldest),
    for the companies in the newest month's scorecard. Months before a company's
    first user are NULL."""
    last = last_complete_month(run_date)
    first = add_months_clamped(last, -(months - 1))
    wide = scorecard_wide(t, add_months_clamped(first, -1), last)
    long = scorecard_long(wide.where(F.col("month") >= F.lit(first)))
    present = wide.where((F.col("month") == F.lit(last)) & (F.col("users_total") > 0)).select("company_id")
    idx = (F.months_between(F.col("month"), F.lit(first)) + 1).cast("int")
    long = (long.join(present, "company_id", "left_semi")
            .withColumn("mi", idx)
            .withColumn("value", F.when(F.col("users_total") > 0, F.col("value"))))
    id_name = F.concat(F.col("company_id").cast("string"), F.lit("_"), F.coalesce(F.col("company_name"), F.lit("")))
    return (long.groupBy(id_name.alias("id_name"), F.col("metric_order").cast("int").alias("metric_order"), "metric")
            .agg(*[F.max(F.when(F.col("mi") == i, F.col("value"))).alias(f"m{i:02d}") for i in range(1, months + 1)]))


def scorecard_history(spark: SparkSession, source_dir: str, run_date=None, dataset: str | None = None) -> DataFrame:
    """Compute the twelve-month matrix and publish it as the scorecard workbook
    dataset at ``dataset`` (a new folder under the shared working folder when
    not given). Returns the published version."""
    t = SourceTables.from_folder(spark, source_dir)
    target = dataset or scratch_path(spark, "scorecard_history_dataset")
    publish_table(build_scorecard_history(t, resolve_run_date(t, run_date)), target)
    return read_published(spark, target)


def build_tenant_kpis(t: SourceTables, company_id: int, month: _dt.date) -> DataFrame:
    """Metrics 1-18 for one tenant with rounded-up averages and simple divisors:
    all users regardless of date, ceil(user-days / days), ceil(user-weeks / 4),
    the daily ratio of the two rounded averages, the weekly ratio of raw counts,
    objects counted whatever their creator."""
    tenant = t.with_frames(
        company_users=t.company_users.where(F.col("company_id") == company_id),
        companies=t.companies.where(F.col("id") == company_id))
    before = add_months_clamped(month, -1)
    months = t.spark.createDataFrame([(company_id, before), (company_id, month)], "company_id bigint, month date")
    wide = scorecard_wide(tenant, before, month, exclude_staff_objects=False, rows=months)
    all_users = tenant.company_users.groupBy("company_id").agg(F.count("*").alias("all_users"))
    w = wide.where(F.col("month") == F.lit(month)).join(all_users, "company_id", "left")
    ceil_days = F.ceil(F.col("user_days") / F.col("days"))
    prev_ceil_days = F.ceil(F.col("prev_user_days") / F.col("prev_days"))
    values = [
        F.coalesce("all_users", F.lit(0)), F.col("users_new"), ceil_days,
        percent_half_up(ceil_days, prev_ceil_days, null_on_zero_numerator=False),
        F.ceil(F.col("user_weeks") / 4),
        percent_half_up(F.col("user_weeks"), F.col("prev_user_weeks"), null_on_zero_numerator=False),
        F.col("monthly_users"),
        percent_half_up(F.col("monthly_users"), F.col("prev_monthly_users")),
    ]
    for k in KINDS:
        values += [F.col(f"{k}_total"), F.col(f"{k}_new")]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("metric_order"), F.lit(METRICS[i]).alias("metric"),
                                 v.cast("double").alias("value")) for i, v in enumerate(values)])
    return w.select(F.inline(entries))


def tenant_kpis(spark: SparkSession, source_dir: str, company_id=None, month=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    cid = int(company_id) if company_id is not None else default_tenant(t)
    return build_tenant_kpis(t, cid, _month_param(t, month))


def build_average_active_users(t: SourceTables) -> DataFrame:
    """Per company and month with logins: user-days over days in the month and
    user-weeks over the month's calendar rows, over all history."""
    m = monthly_login_measures(login_days(t.company_logs, t.company_users))
    return m.select("company_id", "month", F.col("user_days").cast("bigint"),
                    (F.col("user_days") / days_in_month(F.col("month"))).alias("daily_avg"),
                    F.col("user_weeks").cast("bigint"),
                    (F.col("user_weeks") / calendar_rows(F.col("month"))).alias("weekly_avg"))


def average_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_average_active_users(SourceTables.from_folder(spark, source_dir))


def _month_range(t: SourceTables, first, last) -> tuple[_dt.date, _dt.date]:
    last_m = parse_date_value(last).replace(day=1) if last is not None else last_complete_month(resolve_run_date(t))
    first_m = parse_date_value(first).replace(day=1) if first is not None else add_months_clamped(last_m, -11)
    return first_m, last_m


def build_period_ratio(t: SourceTables, first: _dt.date, last: _dt.date) -> DataFrame:
    """Company x every month in range: distinct login users and the half-up
    percent of the previous calendar month's users."""
    prev = add_months_clamped(first, -1)
    end = add_months_clamped(last, 1)
    days = login_days(t.logs_between(prev, end - _dt.timedelta(days=1)), t.company_users, prev, end)
    counts = (days.select("company_id", "user_id", F.trunc("day", "month").alias("month")).distinct()
              .groupBy("company_id", "month").agg(F.count("*").alias("users")))
    active = counts.where((F.col("month") >= F.lit(first)) & F.col("company_id").isNotNull()).select("company_id").distinct()
    spine = active.withColumn("month", F.explode(F.sequence(F.lit(prev), F.lit(last),
                                                            F.make_ym_interval(F.lit(0), F.lit(1)))))
    w = Window.partitionBy("company_id").orderBy("month")
    full = (spine.join(counts, ["company_id", "month"], "left")
            .withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint"))
            .withColumn("prev_users", F.lag("users").over(w)))
    return (full.where(F.col("month") >= F.lit(first))
            .select("company_id", "month", "users", percent_half_up(F.col("users"), F.col("prev_users")).alias("ratio_pct")))


def period_ratio(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_period_ratio(t, *_month_range(t, first, last))


def build_total_and_new(t: SourceTables, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per company, kind and month: objects created before the month's end and within it."""
    objs = _objects_by_company(t, None)
    return (monthly_total_and_new(objs, ["company_id", "kind"], "created_at", first, last)
            .select("company_id", "kind", "month", F.col("total").cast("bigint"), "new"))


def total_and_new(spark: SparkSession, source_dir: str, first=None, last=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_total_and_new(t, *_month_range(t, first, last))
