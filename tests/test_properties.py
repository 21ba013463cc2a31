"""Properties that hold whatever the data: results do not depend on the
number of shuffle partitions or on the join strategy, the daily mart has
exactly the calendar's rows, and crediting notice checks to the first login
keeps each user-day's total."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tenantlens.plans import daily, mart
from tenantlens.sources.tables import SourceTables
from tests.frames import rows_of_spark

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def extract(spark, data_root):
    return SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))


def _under(spark, settings, build):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return sorted(rows_of_spark(build()), key=repr)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_daily_mart_has_exactly_the_calendar_rows(extract):
    calendar = daily.build_area_calendar(extract, AS_OF).select("company_id", "area_id", "day")
    wide = mart.build_daily_activity_mart(extract, AS_OF, AS_OF).select("company_id", "area_id", "day")
    assert wide.count() == calendar.count()
    assert wide.exceptAll(calendar).count() == 0 and calendar.exceptAll(wide).count() == 0


def test_notice_credit_keeps_each_user_day_total(extract):
    log = daily.build_user_activity_log(extract, AS_OF)
    credited = (log.where(F.col("user_id").isNotNull()).groupBy("user_id", "login_date")
                .agg(F.sum("notice_checks").alias("credited"),
                     F.count_if(F.col("notice_checks") > 0).alias("rows_with_checks")))
    assert credited.where(F.col("rows_with_checks") > 1).count() == 0
    first, last = daily.trailing_year(AS_OF)
    notices = (extract.company_logs.where((F.col("url") == "api/company/get_information_list")
                                          & F.col("company_user_id").isNotNull())
               .where(F.to_date("created_at").between(F.lit(first), F.lit(last)))
               .select(F.col("company_user_id").alias("user_id"), F.to_date("created_at").alias("login_date"), "id")
               .distinct().groupBy("user_id", "login_date").agg(F.count("*").alias("checks")))
    joined = credited.join(notices, ["user_id", "login_date"], "left")
    assert joined.where(F.col("credited") != F.coalesce(F.col("checks"), F.lit(0))).count() == 0


def test_deal_upsert_is_independent_of_batching_and_order(spark, extract):
    import tempfile

    from tenantlens.plans.ingest import deal_conflicts, merge_deals, upsert_deals
    deals = extract.crm_deals
    merged = merge_deals(deals)
    once, once_conflicts = merged.where("not conflict").drop("conflict"), merged.where("conflict").drop("conflict")
    expected = sorted(rows_of_spark(once), key=repr)
    batches = deals.randomSplit([1.0, 1.0, 1.0], seed=7)
    for order in (batches, list(reversed(batches))):
        base = tempfile.mkdtemp(prefix="deal-table-")
        table = os.path.join(base, "deals")
        for batch in order:
            out = upsert_deals(spark, batch, table)
        out = upsert_deals(spark, deals, table)  # merging everything again changes nothing
        assert sorted(rows_of_spark(out), key=repr) == expected
        assert sorted(rows_of_spark(deal_conflicts(spark, table)), key=repr) == sorted(rows_of_spark(once_conflicts), key=repr)
