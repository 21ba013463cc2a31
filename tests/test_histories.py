"""Histories that grow with each load: active users of every past day, object states, merged log files."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from tenantlens.plans import ingest
from tenantlens.plans.history import  merge_extract, read_object_history
from tenantlens.plans.ingest import compact_log_table, incremental_load, prepare_log_rows, read_incremental_table
from tenantlens.sources.tables import SCHEMAS

ME = "api/company/auth/me"


def new_dir():
    return tempfile.mkdtemp(prefix="tenantlens-histories-")


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def same_rows(a, b):
    return rows_of(a) == rows_of(b)


def session(i, company, user, day, url=ME):
    return (i, company, user, None, None, 1, url, "{}", dt.datetime.combine(day, dt.time(12)))


def test_object_history_is_the_same_in_any_order_of_extracts(spark):
    # Made up: states change, return to an earlier one, and some objects disappear for a while.
    choose = random.Random(5)
    dates = [dt.date(2024, month, 1) for month in range(1, 7)]
    at = dt.datetime(2023, 5, 5)
    extracts = {day: [(i, "marker", 1, None, choose.choice(["a", "a", "b", None]), 1, at, at, None, choose.choice([None, 1.5]), None)
                      for i in range(12) if choose.random() < 0.85] for day in dates}
    frame = {day: spark.createDataFrame(rows, SCHEMAS["area_objects"]) for day, rows in extracts.items()}
    expected = set()
    for i in range(12):
        series = [next((r for r in extracts[day] if r[0] == i), None) for day in dates]
        begin = 0
        for k in range(1, len(dates) + 1):
            if k == len(dates) or series[k] != series[begin]:
                if series[begin]:
                    expected.add((*series[begin], dates[begin], dates[k] if k < len(dates) else None))
                begin = k
    for order in (dates, dates[::-1], [dates[3], dates[0], dates[5], dates[3], dates[1], dates[4], dates[2], dates[1]]):
        table = new_dir()
        for day in order:
            merge_extract(frame[day], day, table)
        found = read_object_history(spark, table)
        assert found.count() == len(expected) and {tuple(r) for r in found.collect()} == expected
        for day in dates:
            then = found.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
            assert same_rows(then.drop("valid_from", "valid_to"), frame[day])


def test_a_merge_stores_only_what_changed(spark):
    at, table, stored = dt.datetime(2023, 5, 5), new_dir(), []
    for month, name in enumerate(["a", "a", "b", "b"], 1):
        rows = [(i, "marker", 1, None, name if i == 3 else "same", 1, at, at, None, None, None) for i in range(20) if (month, i) != (4, 7)]
        merge_extract(spark.createDataFrame(rows, SCHEMAS["area_objects"]), dt.date(2024, month, 1), table)
        stored.append(spark.read.parquet(f"{table}/data").count())
    assert stored == [20, 20, 21, 22]  # one renamed, then one gone
    assert read_object_history(spark, table).count() == 21


def test_requests_are_sorted_only_where_an_id_repeats(spark, tables):
    day = dt.date(2024, 1, 1)
    rows = [session(i, 1, 1, day + dt.timedelta(days=i % 3)) for i in range(30)]
    once, twice = (prepare_log_rows(tables(company_logs=x).company_logs) for x in (rows, rows + rows[:5]))
    plans = ["Aggregate" in x._jdf.queryExecution().optimizedPlan().toString() for x in (once, twice)]
    assert plans == [False, True] and once.count() == 30 and same_rows(once, twice)


def test_merged_files_hold_each_row_once(spark, tables, monkeypatch):
    day = dt.date(2024, 1, 1)
    t = tables(company_logs=[session(i, 1, 1, day + dt.timedelta(days=i % 3)) for i in range(60)])
    table, whole = new_dir(), prepare_log_rows(t.company_logs)
    for low in range(0, 50, 10):
        incremental_load(spark, t.company_logs.where(F.col("id").between(low, low + 9)), table)
    loaded = whole.where("id < 50")
    reader = read_incremental_table(spark, table)

    def stop(*_, **__):
        raise RuntimeError("made up for the test")

    # Stopped after the merged files are written, before their record is.
    with monkeypatch.context() as patch:
        patch.setattr(ingest.F, "explode", stop)
        with pytest.raises(RuntimeError):
            compact_log_table(spark, table)
    assert same_rows(read_incremental_table(spark, table), loaded)
    first = {r.log_date: tuple(r)[1:] for r in compact_log_table(spark, table).collect()}
    assert {k: v for k, v in first.items()} == {day + dt.timedelta(days=i): (n, 5, 1) for i, n in enumerate([17, 17, 16])}
    assert same_rows(read_incremental_table(spark, table), loaded) and same_rows(reader, loaded)
    second = {tuple(r)[2:] for r in compact_log_table(spark, table).collect()}
    assert second == {(1, 1)}
    incremental_load(spark, t.company_logs, table)
    assert same_rows(read_incremental_table(spark, table), whole)
    assert {tuple(r)[2:] for r in compact_log_table(spark, table).collect()} == {(2, 1)}
    assert same_rows(read_incremental_table(spark, table), whole)
    assert {r.files_after for r in compact_log_table(spark, new_dir()).collect()} == set()


def test_a_load_over_known_dates_leaves_one_file_a_date(spark, tables):
    # Large tables are joined by shuffles, which deal the ids of a date to many tasks.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    former = {key: spark.conf.get(key, None) for key in settings}
    day = dt.date(2024, 1, 1)
    t, table = tables(company_logs=[session(i, 1, 1, day + dt.timedelta(days=i % 3)) for i in range(300)]), new_dir()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        incremental_load(spark, t.company_logs.where("id between 50 and 149"), table)
        incremental_load(spark, t.company_logs, table)  # late and new requests
    finally:
        for key, value in former.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert same_rows(read_incremental_table(spark, table), prepare_log_rows(t.company_logs))
    assert {r.files_before for r in compact_log_table(spark, table).collect()} == {2}
