"""Monthly measures: login activity per company and month, and cumulative
totals with new counts over a dense month spine."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import add_months_clamped, month_start, sunday_of
from tenantlens.operators.logins import login_requests, non_staff_users, resolve_logins


def shifted(ts: str, hours: int):
    """A timestamp column moved by ``hours`` (negative moves it back)."""
    col = F.col(ts)
    return col + F.make_dt_interval(F.lit(0), F.lit(hours)) if hours else col


def raw_range(ts: str, first: _dt.date, end_exclusive: _dt.date, hours: int = 0):
    """Predicate on the stored timestamp equivalent to ``first <= ts + hours < end``.

    The bounds are shifted instead of the column so the filter still reaches the scan."""
    lo = _dt.datetime.combine(first, _dt.time()) - _dt.timedelta(hours=hours)
    hi = _dt.datetime.combine(end_exclusive, _dt.time()) - _dt.timedelta(hours=hours)
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))


def login_days(logs: DataFrame, users: DataFrame, first: _dt.date | None = None,
               end_exclusive: _dt.date | None = None, shift_hours: int = 0,
               staff_domain: str | None = config.STAFF_EMAIL_DOMAIN) -> DataFrame:
    """Distinct (company_id, user_id, day) of logins matched by payload e-mail to
    users (non-staff users when ``staff_domain`` is given); the company is the user's."""
    if first is not None:
        logs = logs.where(raw_range("created_at", first, end_exclusive, shift_hours))
    logins = login_requests(logs).withColumn("local_ts", shifted("created_at", shift_hours))
    candidates = non_staff_users(users, staff_domain) if staff_domain else users
    return (resolve_logins(logins, candidates, keep_unmatched=False)
            .select("company_id", "user_id", F.to_date("local_ts").alias("day"))
            .distinct())


def monthly_login_measures(days: DataFrame) -> DataFrame:
    """Per (company_id, month): user_days, user_weeks (Sunday weeks within the
    month; a week spanning two months counts in both) and distinct users."""
    return (days.withColumns({"month": month_start(F.col("day")), "wk": sunday_of(F.col("day"))})
            .groupBy("company_id", "month")
            .agg(F.count("*").alias("user_days"),
                 F.count_distinct("user_id", "wk").alias("user_weeks"),
                 F.count_distinct("user_id").alias("monthly_users")))


def month_sequence(first: _dt.date, last: _dt.date):
    return F.sequence(F.lit(first), F.lit(last), F.make_ym_interval(F.lit(0), F.lit(1)))


def monthly_total_and_new(facts: DataFrame, keys: list[str], ts_col: str, first: _dt.date, last: _dt.date,
                          shift_hours: int = 0) -> DataFrame:
    """(keys, month, total, new) for every month in [first, last] and every key
    with a fact before the end of ``last``: total counts facts created before the
    month's end, new those created within it.

    Facts are first counted per (keys, creation month); the running total then
    runs over a dense month spine with everything before ``first`` folded into
    an opening balance, so ``total(m) - total(m-1) = new(m)`` holds exactly.
    """
    end = add_months_clamped(last, 1)
    created = month_start(F.to_date(shifted(ts_col, shift_hours)))
    # One aggregate per (keys, month), months before ``first`` folded into it
    # as the opening balance; ``new`` leaves the folded history out. The spine
    # keys and the running total both read this one aggregate, so the facts
    # are scanned once.
    folded = (facts.where(F.col(ts_col) < F.lit(
        _dt.datetime.combine(end, _dt.time()) - _dt.timedelta(hours=shift_hours)).cast("timestamp_ntz"))
              .groupBy(*keys, F.greatest(created, F.lit(first)).alias("month"))
              .agg(F.count("*").alias("n"), F.count_if(created >= F.lit(first)).alias("new")))
    # The dense month rows come from the aggregate itself: each key's months
    # (at most the months in [first, last]) are gathered into a map, and the
    # month sequence is exploded against it, so no second branch re-reads the
    # facts and the window runs on the partitioning of the key aggregate.
    per_key = folded.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("n", "new")))).alias("_m"))
    cell = F.try_element_at(F.col("_m"), F.col("month"))
    w = (Window.partitionBy(*keys).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_key.select(*keys, "_m", F.explode(month_sequence(first, last)).alias("month"))
            .select(*keys, "month",
                    F.sum(F.coalesce(cell["n"], F.lit(0))).over(w).cast("bigint").alias("total"),
                    F.coalesce(cell["new"], F.lit(0)).cast("bigint").alias("new")))
