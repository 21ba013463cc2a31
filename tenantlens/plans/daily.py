"""Daily activity reports: logins, accounts, objects and import/export traffic.

Every aggregate is computed at its own grain (user-day, area-day, company-day)
from pruned, date-bounded scans, and only the aggregated rows are joined to
spines or dimensions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.dates import add_months_clamped
from tenantlens.functions.labels import decode_platform, is_staff_email, staff_flag, strip_newlines
from tenantlens.functions.payload import is_json_object, payload_id
from tenantlens.operators.activity import in_day_range
from tenantlens.operators.hierarchy import area_rows, representative_area, snapshot_areas
from tenantlens.operators.joins import join_known
from tenantlens.operators.logins import login_requests, resolve_logins, user_email_keys
from tenantlens.operators.objects import lifecycle_flags
from tenantlens.operators.spines import day_spine, running_total
from tenantlens.plans.common import resolve_as_of, resolve_run_date
from tenantlens.sources.lookups import checked_broadcast, endpoint_catalog
from tenantlens.sources.tables import SourceTables


def trailing_year(as_of: _dt.date) -> tuple[_dt.date, _dt.date]:
    """[as_of - 1 year (clamped), as_of]."""
    return add_months_clamped(as_of, -12), as_of


def _distinct_logins(t: SourceTables, first=None, last=None) -> DataFrame:
    logs = t.company_logs if first is None else t.logs_between(first, last)
    return login_requests(logs).dropDuplicates(["log_id"])


# --- logins -----------------------------------------------------------------

def build_resolved_logins(t: SourceTables) -> DataFrame:
    """Every distinct login request with each user its payload e-mail matches."""
    return (resolve_logins(_distinct_logins(t), t.company_users)
            .select("log_id", "created_at", "email", "user_id", "company_id"))


def resolved_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_resolved_logins(SourceTables.from_folder(spark, source_dir))


def build_user_activity_log(t: SourceTables, as_of) -> DataFrame:
    """One row per login (per matching user) in the trailing year, with that
    day's notice checks credited to the user's first login of the day."""
    first, last = trailing_year(as_of)
    logins = (resolve_logins(_distinct_logins(t, first, last), t.company_users)
              .withColumn("login_date", F.to_date("created_at")))
    # The first login of each user-day, by (time, request id). Logins without a
    # user each form their own window partition, so they never gather in one task.
    solo = F.when(F.col("user_id").isNull(), F.col("log_id"))
    w = Window.partitionBy("user_id", "login_date", solo).orderBy("created_at", "log_id")
    ranked = logins.withColumn("is_first", F.col("user_id").isNotNull() & (F.row_number().over(w) == 1))
    notices = (t.logs_between(first, last).where((F.col("url") == config.NOTICE_URL)
                                                 & F.col("company_user_id").isNotNull())
               .select(F.col("company_user_id").alias("user_id"), F.to_date("created_at").alias("login_date"), "id")
               .distinct()
               .groupBy("user_id", "login_date").agg(F.count("*").alias("checks")))
    return (ranked.join(notices, ["user_id", "login_date"], "left")
            .select("user_id", "login_date",
                    decode_platform(F.col("platform")).alias("platform"),
                    F.when(F.col("is_first"), F.coalesce(F.col("checks"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("notice_checks")))


def user_activity_log(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_user_activity_log(t, resolve_as_of(t, as_of))


def build_user_login_days(t: SourceTables, as_of) -> DataFrame:
    """Distinct (user, login date) in the trailing year, unknown users as NULL."""
    first, last = trailing_year(as_of)
    logins = login_requests(t.logs_between(first, last))
    return (resolve_logins(logins, t.company_users)
            .select("user_id", F.to_date("created_at").alias("login_date")).distinct())


def user_login_days(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_user_login_days(t, resolve_as_of(t, as_of))


def login_span_by_email(logs: DataFrame) -> DataFrame:
    """Per e-mail key: first and last login date and distinct login days.

    Aggregated before meeting the user table, so the join sees one row per
    address instead of every login."""
    return (login_requests(logs).where(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.min(F.to_date("created_at")).alias("first_login"),
                 F.max(F.to_date("created_at")).alias("last_login"),
                 F.count_distinct(F.to_date("created_at")).alias("login_days")))


def build_first_last_seen(t: SourceTables) -> DataFrame:
    span = login_span_by_email(t.company_logs)
    return (user_email_keys(t.company_users).join(span, "email_key")
            .select("user_id", "first_login", "last_login", "login_days"))


def first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered user: first and last login date and login days, all history."""
    return build_first_last_seen(SourceTables.from_folder(spark, source_dir))


def build_user_accounts(t: SourceTables, run_date) -> DataFrame:
    """One row per user (or per company without users) with registration date,
    staff flag and, for non-staff users, first and last login dates."""
    span = login_span_by_email(t.company_logs)
    users = (t.company_users.select(F.col("id").alias("user_id"), F.col("company_id").alias("u_company_id"),
                                    F.col("name").alias("user_name"), "email",
                                    F.col("created_at").alias("user_created_at"))
             .withColumn("email_key", F.lower(F.trim("email"))))
    c = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    rows = c.join(users, c.company_id == users.u_company_id, "left").join(span, "email_key", "left")
    staff = F.coalesce(is_staff_email(F.col("email")), F.lit(False))
    hide = staff | F.col("email").isNull()
    return rows.select(
        "company_id", "company_name", F.to_date("user_created_at").alias("registered_date"), "user_id",
        "user_name", staff_flag(F.col("email")).alias("is_staff"),
        F.when(~hide, F.col("first_login")).alias("first_login"),
        F.when(~hide, F.col("last_login")).alias("last_login"),
        F.lit(run_date).alias("run_date"))


def user_accounts(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_user_accounts(t, resolve_run_date(t, run_date))


def build_account_growth_daily(t: SourceTables, run_date) -> DataFrame:
    """Company x 365 days: non-staff accounts created before each day and app
    downloads up to and including it; days without accounts are dropped."""
    first = run_date - _dt.timedelta(days=364)
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    spine = day_spine(companies, first, run_date)
    # An account created on date d counts from day d + 1.
    accounts = (t.company_users.where(F.col("email").isNotNull() & ~is_staff_email(F.col("email"))
                                      & F.col("company_id").isNotNull())
                .groupBy("company_id", F.date_add(F.to_date("created_at"), 1).alias("day"))
                .agg(F.count("*").alias("n")))
    downloads = (t.company_logs.where((F.col("url") == config.DOWNLOAD_URL) & F.col("company_id").isNotNull()
                                      & (F.col("created_at") < F.lit(_dt.datetime.combine(
                                          run_date + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz")))
                 .select("company_id", F.to_date("created_at").alias("day"), "id").distinct()
                 .groupBy("company_id", "day").agg(F.count("*").alias("n")))
    with_accounts = running_total(spine, accounts, ["company_id"], "day", "n", first, "accounts")
    with_both = running_total(with_accounts, downloads, ["company_id"], "day", "n", first, "downloads")
    return (with_both.where(F.col("accounts") > 0)
            .select("company_id", "company_name", "day", "accounts", "downloads"))


def account_growth_daily(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_account_growth_daily(t, resolve_run_date(t, run_date))


# --- areas and objects --------------------------------------------------------

def build_area_calendar(t: SourceTables, run_date) -> DataFrame:
    """Every hierarchy row (area-less ones included) x the 365 days ending at run_date."""
    rows = area_rows(t.companies, t.plants, t.plant_areas, keep_empty=True)
    return day_spine(rows, run_date - _dt.timedelta(days=364), run_date)


def area_calendar(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_area_calendar(t, resolve_run_date(t, run_date))


def build_object_master(t: SourceTables) -> DataFrame:
    """One row per object and area row of the snapshot area set (recovered
    areas named ''), with lifecycle dates, platforms and creator.

    An area listed under several companies repeats its objects, so the areas are joined last:
    creators are looked up and dates and names worked out once per object."""
    area_set = snapshot_areas(t.companies, t.plants, t.plant_areas, t.company_users, t.area_objects,
                              recovered_name="empty", with_plant=False)
    users = t.company_users.select(F.col("id").alias("_user"), F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    objs = (lifecycle_flags(t.area_objects)
            .transform(join_known, users, "company_user_id", "_user", "id")
            .select("plant_area_id", F.col("id").alias("object_id"), F.col("kind").alias("category"),
                    F.when(F.col("kind") == "pipe", F.lit("")).otherwise(strip_newlines(F.col("name"))).alias("name"),
                    F.col("created_date").alias("registered_date"),
                    F.when(F.col("is_updated"), F.to_date("updated_at")).alias("updated_date"),
                    F.to_date("deleted_at").alias("deleted_date"),
                    "platform", "user_id", "user_name"))
    platform = decode_platform(F.col("platform"))
    return (objs.join(area_set, objs.plant_area_id == area_set.area_id)
            .select("company_id", "company_name", "area_id", "area_name", "object_id", "category", "name",
                    "registered_date", platform.alias("registered_from"),
                    "updated_date", platform.alias("updated_from"),
                    "deleted_date", F.when(F.col("category") != "machine", platform).alias("deleted_from"),
                    "user_id", "user_name"))


def object_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_object_master(SourceTables.from_folder(spark, source_dir))


def _object_states(objs: DataFrame) -> DataFrame:
    """One row per (object, state) for the states the object is in."""
    f = lifecycle_flags(objs)
    states = F.array_compact(F.array(
        F.lit("registered"),
        F.when(F.col("is_updated"), F.lit("updated")),
        F.when(F.col("is_deleted") & (F.col("kind") != "machine"), F.lit("deleted")),
        F.when(F.col("is_located"), F.lit("located"))))
    return f.withColumn("state", F.explode(states))


def customer_objects(t: SourceTables, as_of, staff_domain: str = config.STAFF_EMAIL_DOMAIN) -> DataFrame:
    """Objects created in the trailing year on an unknown, web or app platform, after the
    staff rules: markers, measurements and simulations need a known non-staff creator with
    an e-mail; machines and pipes drop only creators with a staff e-mail."""
    first, last = trailing_year(as_of)
    objs = t.area_objects.where(in_day_range("created_at", first, last)
                                & (F.col("platform").isNull() | F.col("platform").isin(1, 2)))
    creators = t.company_users.select(F.col("id").alias("_creator"), F.col("email").alias("creator_email"))
    joined = join_known(objs, creators, "company_user_id", "_creator", "id")
    staff = is_staff_email(F.col("creator_email"), staff_domain)
    strict = F.col("creator_email").isNotNull() & ~staff
    lenient = ~F.coalesce(staff, F.lit(False))
    return joined.where(F.when(F.col("kind").isin("machine", "pipe"), lenient).otherwise(strict))


def build_object_activity_daily(t: SourceTables, as_of) -> DataFrame:
    """Per area and creation day in the trailing year: counts of ``customer_objects`` by
    kind, lifecycle state and platform (unknown, web, app)."""
    return (_object_states(customer_objects(t, as_of))
            .groupBy(F.col("plant_area_id").alias("area_id"), F.col("created_date").alias("day"), "kind", "state",
                     decode_platform(F.col("platform")).alias("platform"))
            .agg(F.count("*").alias("count")))


def object_activity_daily(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return build_object_activity_daily(t, resolve_as_of(t, as_of))


def build_lifecycle_counts(t: SourceTables) -> DataFrame:
    """Per area, kind and platform over all history: registered, updated,
    deleted and located counts."""
    f = lifecycle_flags(t.area_objects)
    return (f.groupBy(F.col("plant_area_id").alias("area_id"), "kind",
                      decode_platform(F.col("platform")).alias("platform"))
            .agg(F.count("*").alias("registered"), F.count_if("is_updated").alias("updated"),
                 F.count_if("is_deleted").alias("deleted"), F.count_if("is_located").alias("located")))


def lifecycle_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lifecycle_counts(SourceTables.from_folder(spark, source_dir))


# --- import / export traffic ---------------------------------------------------

def catalogued_requests(t: SourceTables, scopes=("area", "company"), first=None, last=None) -> DataFrame:
    """Distinct requests to catalogued import/export URLs with their scope,
    operation, day and resolved area (column first, then payload)."""
    logs = t.company_logs if first is None else t.logs_between(first, last)
    catalog = checked_broadcast(endpoint_catalog(t.endpoints, scopes), key="url")
    return (logs.join(catalog, "url")
            .select("id", "scope", "operation", "company_id", F.to_date("created_at").alias("day"),
                    F.coalesce(F.col("plant_area_id"),
                               payload_id(F.col("request_parameters"), "plant_area_id")).alias("area_id"))
            .distinct())


def build_endpoint_counts(t: SourceTables) -> DataFrame:
    """Daily counts per catalogued operation, by resolved area (area scope) or
    company (company scope), all history."""
    req = catalogued_requests(t)
    return (req.select("scope", F.when(F.col("scope") == "area", F.col("area_id"))
                       .otherwise(F.col("company_id")).alias("group_id"), "day", "operation", "id")
            .groupBy("scope", "group_id", "day", "operation").agg(F.count("*").alias("count")))


def endpoint_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_endpoint_counts(SourceTables.from_folder(spark, source_dir))


def transfer_counts(t: SourceTables, run_date, scopes=("area", "company")) -> DataFrame:
    """Distinct catalogued requests in the year to run_date counted per scope,
    resolved area, company, day and operation: one scan of the log serves both
    the area-level and the company-level reports."""
    first, last = trailing_year(run_date)
    return (catalogued_requests(t, scopes, first, last)
            .groupBy("scope", "area_id", "company_id", "day", "operation").agg(F.count("*").alias("count")))


def build_area_transfers_daily(t: SourceTables, run_date, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else transfer_counts(t, run_date, ("area",))
    return (counts.where(F.col("scope") == "area")
            .groupBy("area_id", "day", "operation").agg(F.sum("count").alias("count")))


def area_transfers_daily(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Per area, day and operation: area-level import/export requests in the year to run_date."""
    t = SourceTables.from_folder(spark, source_dir)
    return build_area_transfers_daily(t, resolve_run_date(t, run_date))


def build_company_transfers_daily(t: SourceTables, run_date, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else transfer_counts(t, run_date, ("company",))
    per_company = (counts.where(F.col("scope") == "company")
                   .groupBy("company_id", "day", "operation").agg(F.sum("count").alias("count")))
    rep = representative_area(t.companies, t.plants, t.plant_areas).select("company_id", "area_id")
    return (per_company.join(rep, "company_id", "left")
            .select("company_id", "area_id", "day", "operation", "count"))


def company_transfers_daily(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Per company, day and operation: company-level import/export requests,
    booked to the company's representative area."""
    t = SourceTables.from_folder(spark, source_dir)
    return build_company_transfers_daily(t, resolve_run_date(t, run_date))


def build_login_failure_candidates(t: SourceTables) -> DataFrame:
    """Login requests that tie to no registered user, with the reason."""
    logins = t.company_logs.where(F.col("url") == config.LOGIN_URL).select(
        F.col("id").alias("log_id"), "created_at", "request_parameters").dropDuplicates(["log_id"])
    logins = logins.withColumns({
        "parsed": is_json_object(F.col("request_parameters")),
        "email": F.when(is_json_object(F.col("request_parameters")),
                        F.get_json_object("request_parameters", "$.email")),
    }).withColumn("email_key", F.lower(F.trim("email")))
    known = user_email_keys(t.company_users).select("email_key").distinct()
    return (logins.join(known.withColumn("known", F.lit(True)), "email_key", "left")
            .withColumn("reason", F.when(~F.col("parsed"), F.lit("unparsable"))
                        .when(F.col("email").isNull(), F.lit("no_email"))
                        .when(F.col("known").isNull(), F.lit("unknown_email")))
            .where(F.col("reason").isNotNull())
            .select("log_id", "created_at", "email", "reason"))


def login_failure_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_login_failure_candidates(SourceTables.from_folder(spark, source_dir))
