"""Reports for account managers: how new users get started, and what each company uses and buys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.labels import is_staff_email
from tenantlens.operators.crm import latest_versions
from tenantlens.plans.common import resolve_as_of
from tenantlens.plans.daily import build_resolved_logins
from tenantlens.plans.snapshot import trailing_active_members
from tenantlens.sources.tables import SourceTables

FUNNEL_STEPS = ["registered", "login", "object", "transfer"]


def next_step(reached: DataFrame, events: DataFrame, before: str, step: str) -> DataFrame:
    """Adds ``step``: the time of each user's first event (``user_id``, ``at``) at or after
    the step ``before``; NULL where there is none."""
    first = (events.join(reached.where(F.col(before).isNotNull()).select("user_id", before), "user_id")
             .where(F.col("at") >= F.col(before)).groupBy("user_id").agg(F.min("at").alias(step)))
    return reached.join(first, "user_id", "left")


def onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each company's non-staff users reached registration, first login, first
    object and first import or export, in this order, and the median days it took them.
    Companies are those of such users; a step that nobody reached has 0 users."""
    t = SourceTables.from_folder(spark, source_dir)
    customers = F.col("company_id").isNotNull() & ~F.coalesce(is_staff_email(F.col("email")), F.lit(False))
    reached = t.company_users.where(customers).select(F.col("id").alias("user_id"), "company_id", F.col("created_at").alias("registered"))
    transfers = t.company_logs.join(t.endpoints.where("scope is not null").select("url"), "url", "left_semi")
    event = lambda rows, user: rows.where(F.col(user).isNotNull()).select(F.col(user).alias("user_id"), F.col("created_at").alias("at"))
    events = [event(build_resolved_logins(t), "user_id"), event(t.area_objects, "company_user_id"), event(transfers, "company_user_id")]
    for before, step, rows in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:], events):
        reached = next_step(reached, rows, before, step)
    days = lambda step: F.timestamp_diff("MICROSECOND", "registered", step) / 86_400_000_000
    steps = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(step).alias("step_name"), days(step).alias("days")) for i, step in enumerate(FUNNEL_STEPS, 1)))
    return (reached.select("company_id", F.explode(steps).alias("s")).groupBy("company_id", "s.step", "s.step_name")
            .agg(F.count("s.days").alias("users"), F.median("s.days").alias("median_days")))


def account_overview(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One row per company: registered users, users of the trailing month, linked CRM
    customers, their deals in the latest version, and the last sales action up to ``as_of``
    (default: the newest request date). Companies that share a name share its customers."""
    t = SourceTables.from_folder(spark, source_dir)
    as_of = resolve_as_of(t, as_of)
    registered = t.company_users.groupBy("company_id").agg(F.count("*").alias("registered_users"))
    active = trailing_active_members(spark, source_dir, as_of).select("company_id", "month_users")
    linked = (t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
              .join(t.crm_id_map.where("customer_id is not null").distinct(), "company_name").select("company_id", "customer_id"))
    acted = F.substring("startDatetime", 1, 10).try_cast("date")  # the date as written, whatever its offset
    actions = (t.crm_actions.select(F.col("deal.id").alias("id"), acted.alias("day")).where(F.col("id").isNotNull() & (F.col("day") <= F.lit(as_of)))
               .groupBy("id").agg(F.max("day").alias("day")))
    deals = latest_versions(t.crm_deals.select("id", "updatedAt", "amount", F.col("customer.id").alias("customer_id")))
    sold = (deals.where("customer_id is not null").join(actions, "id", "left").groupBy("customer_id")
            .agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"), F.max("day").alias("day")))
    crm = (linked.join(sold, "customer_id", "left").groupBy("company_id")
           .agg(F.count("*").alias("customers"), F.sum("deals").alias("deals"), F.sum("amount").alias("deal_amount"), F.max("day").alias("last_action")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
            .join(registered, "company_id", "left").join(active, "company_id", "left").join(crm, "company_id", "left")
            .select("company_id", "company_name", *map(zero, ("registered_users", "month_users", "customers", "deals", "deal_amount")), "last_action"))
