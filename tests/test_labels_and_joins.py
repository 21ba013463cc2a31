"""Small column functions, and lookups of rows that mostly lack the key."""

import datetime as dt

from pyspark.sql import functions as F

from tenantlens.functions.dates import parse_date
from tenantlens.functions.labels import endpoint_name, format_id
from tenantlens.operators.joins import join_known


def test_dates_ids_and_operation_names(spark):
    df = spark.createDataFrame([("2024/3/5", 7, "api/company/import_marker"), ("2024-03-05", None, "ping"), ("soon", 0, None)],
                               "day string, id bigint, url string")
    rows = df.select(parse_date(F.col("day")), format_id(F.col("id")), endpoint_name(F.col("url"))).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 3, 5), "7", "import_marker"), (dt.date(2024, 3, 5), "", "ping"), (None, "0", None)]


def test_rows_without_a_key_stay_and_spread_over_tasks(spark):
    rows = spark.range(400).select("id", F.when(F.col("id") < 4, F.col("id") % 3).alias("user"))
    users = spark.createDataFrame([(0, "a"), (1, "b"), (None, "nobody")], "user_id bigint, name string")
    joined = join_known(rows, users.hint("shuffle_hash"), "user", "user_id", "id")
    found = {r.id: r.name for r in joined.where("name is not null").collect()}
    assert joined.count() == 400 and found == {0: "a", 1: "b", 3: "a"}
    assert joined.columns == ["id", "user", "name"]
    spread = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        again = join_known(rows, users.hint("shuffle_hash"), "user", "user_id", "id")
        assert max(r["count"] for r in again.groupBy(F.spark_partition_id()).count().collect()) < 200
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", spread)
