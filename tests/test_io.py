"""Round trips through the file sinks, publication, incremental loading and
streaming restarts. The text rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantlens.plans.ingest import (LOG_COLUMNS, incremental_load, ingest_logs, log_quarantine, prepare_log_rows,
                                     read_incremental_table)
from tenantlens.sources.lookups import checked_broadcast
from tenantlens.sources.tables import SCHEMAS
from tenantlens.streaming import jobs as streams

T = dt.datetime
TEXT_ROWS = [(1, "plain"), (2, '  blanks and "quotes", commas  '), (3, "line\r\nbreak"), (4, ""), (5, None),
             (6, "日本語, テキスト")]


def new_dir():
    return tempfile.mkdtemp(prefix="tenantlens-io-")


def _logs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["company_logs"])


def test_log_ingest_partitions_and_quarantine(spark):
    rows = [(1, 1, 1, None, None, 1, "u", '{"email": "a@x", "plant_area_id": "7"}', T(2024, 1, 1, 5)),
            (1, 1, 1, None, None, 1, "u", '{"email": "a@x", "plant_area_id": "7"}', T(2024, 1, 1, 5)),
            (2, 1, 1, None, None, 1, "u", "not-json", T(2024, 1, 2, 5)),
            (3, 1, 1, None, None, 1, "u", '{"plant_id": 7.5}', T(2023, 12, 30, 5))]
    base = new_dir()
    ingest_logs(_logs(spark, rows), os.path.join(base, "t"))
    table = spark.read.parquet(os.path.join(base, "t"))
    got = {r.id: r for r in table.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].payload_email == "a@x" and got[1].payload_plant_area_id == 7 and got[3].payload_plant_id is None
    folders = sorted(f for f in os.listdir(os.path.join(base, "t")) if not f.startswith(("_", ".")))
    assert folders == ["log_date=2023-12-30", "log_date=2024-01-01", "log_date=2024-01-02"]
    assert [r.id for r in log_quarantine(spark, os.path.join(base, "t")).collect()] == [2]
    # Re-ingesting one date replaces only that date, and the quarantine still lists the others.
    ingest_logs(_logs(spark, rows[:1]), os.path.join(base, "t"))
    assert spark.read.parquet(os.path.join(base, "t")).count() == 3
    assert [r.id for r in log_quarantine(spark, os.path.join(base, "t")).collect()] == [2]


def test_incremental_load_survives_stop_and_repeat(spark):
    rows = [(i, 1, 1, None, None, 1, "u", "{}", T(2024, 1, 1 + i % 5, 5)) for i in range(1, 31)]
    rows.append((31, 1, 1, None, None, 1, "u", "{}", T(2023, 6, 1)))  # a late row with a new id
    table = os.path.join(new_dir(), "log")
    logs = _logs(spark, rows)
    incremental_load(spark, logs.where("id <= 10"), table)
    incremental_load(spark, logs.where("id <= 10"), table)
    (prepare_log_rows(logs.where("id > 10 and id <= 20")).withColumn("batch", F.lit("interrupted"))
     .write.mode("append").partitionBy("log_date", "batch").parquet(os.path.join(table, "data")))
    assert read_incremental_table(spark, table).count() == 10
    incremental_load(spark, logs, table)
    incremental_load(spark, logs.union(logs), table)
    out = read_incremental_table(spark, table)
    assert out.count() == 31 and out.select("id").distinct().count() == 31
    assert out.columns == LOG_COLUMNS
    assert out.where("id = 31").first().log_date == dt.date(2023, 6, 1)


def test_quarantine_lists_non_object_payloads(spark):
    logs = _logs(spark, [(1, 1, 1, None, None, 1, "u", "[1, 2]", T(2024, 1, 1)),
                         (2, 1, 1, None, None, 1, "u", "{}", T(2024, 1, 1)),
                         (3, 1, 1, None, None, 1, "u", None, T(2024, 1, 1)),
                         (4, 1, 1, None, None, 1, "u", '[{"email": "a@x"}]', T(2024, 1, 1)),
                         (5, 1, 1, None, None, 1, "u", '{"email": "a@x"', T(2024, 1, 1)),
                         (6, 1, 1, None, None, 1, "u", '{"email": "a@x"} x', T(2024, 1, 1))])
    table = os.path.join(new_dir(), "t")
    ingest_logs(logs, table)
    assert sorted(r.id for r in log_quarantine(spark, table).collect()) == [1, 3, 4, 5, 6]
    assert spark.read.parquet(table).where("payload_email is not null").count() == 0


def test_checked_broadcast_respects_bound(spark):
    small = spark.range(5)
    plan = checked_broadcast(small, 10).join(spark.range(100), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    big = spark.range(50)
    assert checked_broadcast(big, 10) is big


def test_repeated_lookup_keys_stop_a_join(spark):
    catalog = spark.createDataFrame([("u", "a"), ("v", "b"), ("u", "c")], "url string, scope string")
    with pytest.raises(ValueError, match="u"):
        checked_broadcast(catalog, key="url")
    assert checked_broadcast(catalog.distinct().where("scope <> 'c'"), key="url").count() == 2


def test_login_stream_restart_writes_each_login_once(spark, data_root):
    source = os.path.join(data_root, "odd")
    out, checkpoint = os.path.join(new_dir(), "logins"), os.path.join(new_dir(), "cp")
    first = streams.login_stream_resolve(spark, source, checkpoint=checkpoint, out_path=out).count()
    again = streams.login_stream_resolve(spark, source, checkpoint=checkpoint, out_path=out)
    assert again.count() == first
    assert again.select("log_id", "user_id").distinct().count() == first


def test_deal_upsert_in_batches_equals_one_merge(spark):
    from tenantlens.plans.ingest import deal_conflicts, merge_deals, upsert_deals
    schema = "id bigint, name string, updatedAt string, amount bigint, customer struct<id:bigint,name:string>, " \
             "phase struct<id:bigint,name:string>"
    rows = [(1, "a", "2024-01-01T00:00:00+09:00", 10, None, (1, "Lead")),
            (1, "a", "2024-01-02T00:00:00+09:00", 20, None, (2, "Won")),
            (2, "b", "2024-01-01T00:00:00Z", 5, (7, "C"), None),
            (2, "b", "2024-01-01T09:00:00+09:00", 6, (7, "C"), None),  # same instant, other content
            (3, "c", "2024-03-01T00:00:00Z", 1, None, None)]
    fetched = spark.createDataFrame(rows, schema)
    base = new_dir()
    table = os.path.join(base, "deals")
    upsert_deals(spark, fetched.where("amount in (20, 5)"), table)
    upsert_deals(spark, fetched.where("amount not in (20, 5)"), table)
    out = upsert_deals(spark, fetched, table)
    once = merge_deals(fetched).where("not conflict")
    assert sorted((r.id, r.amount) for r in out.collect()) == sorted((r.id, r.amount) for r in once.collect())
    assert sorted((r.id, r.amount) for r in out.collect()) == [(1, 20), (3, 1)]
    assert sorted((r.id, r.amount) for r in deal_conflicts(spark, table).collect()) == [(2, 5), (2, 6)]


def _feed_file(df, staging, target):
    """Write ``df`` as one Parquet file named ``target`` (a file the stream picks up)."""
    import glob
    import shutil
    df.coalesce(1).write.parquet(staging)
    part = [p for p in glob.glob(os.path.join(staging, "part-*")) if p.endswith(".parquet")][0]
    shutil.copy(part, target)


def test_published_activity_summary_matches_a_brute_force_count(spark, data_root):
    import pandas as pd

    from tenantlens.plans import export
    folder = os.path.join(data_root, "sf0.01")
    got = {r.company_id: (r.company_name, r.requests, r.last_request_date)
           for r in export.publish_dataset(spark, folder, os.path.join(new_dir(), "summary")).collect()}
    logs = pd.read_parquet(os.path.join(folder, "company_logs.parquet"), columns=["id", "company_id", "created_at"])
    logs = logs[logs["company_id"].notna()].drop_duplicates("id")
    per = logs.groupby("company_id").agg(requests=("id", "size"), last=("created_at", "max"))
    companies = pd.read_parquet(os.path.join(folder, "companies.parquet"), columns=["id", "name"])
    expected = {}
    for row in companies.itertuples():
        if row.id in per.index:
            stats = per.loc[row.id]
            expected[row.id] = (row.name, int(stats["requests"]), stats["last"].date())
        else:
            expected[row.id] = (row.name, 0, None)
    assert got == expected
