"""Extracts in any order, tables stored as folders, tenants without users, malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantlens.operators.crm import custom_value
from tenantlens.functions.payload import is_json_object, parsed, payload_fields
from tenantlens.plans.ingest import incremental_load, prepare_log_rows, read_incremental_table
from tenantlens.plans.measurements import parse_points
from tenantlens.plans.scorecard import build_tenant_kpis
from tenantlens.sources.tables import SCHEMAS
from tenantlens.streaming.jobs import login_stream_resolve


def request(i, url="x", payload="{}"):
    return (i, 1, 1, None, None, 1, url, payload, dt.datetime(2024, 1, 1 + i % 3, 9))


def test_extracts_load_in_any_order(spark, tmp_path):
    logs = spark.createDataFrame([request(i) for i in range(1, 21)], SCHEMAS["company_logs"])
    table = str(tmp_path / "log")
    for part in ("id > 10", "id <= 10", "id between 5 and 15", "id > 0"):
        incremental_load(spark, logs.where(part), table)
    loaded = read_incremental_table(spark, table)
    assert sorted(loaded.collect()) == sorted(prepare_log_rows(logs).collect())


def test_login_stream_reads_a_folder_table_and_survives_a_batch_without_logins(spark, tmp_path):
    users = spark.createDataFrame([(1, 7, "A", "a@x.example", dt.datetime(2023, 1, 1))], SCHEMAS["company_users"])
    users.write.parquet(str(tmp_path / "company_users.parquet"))
    table, out, checkpoint = str(tmp_path / "company_logs.parquet"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    write = lambda row: spark.createDataFrame([row], SCHEMAS["company_logs"]).write.mode("append").parquet(table)
    write(request(1))
    assert login_stream_resolve(spark, str(tmp_path), checkpoint, out).count() == 0
    write(request(2, "api/company/auth/login", '{"email":"a@x.example"}'))
    assert [(r.log_id, r.user_id) for r in login_stream_resolve(spark, str(tmp_path), checkpoint, out).collect()] == [(2, 1)]


@pytest.mark.parametrize("created, total", [([], 0), ([dt.datetime(2024, 6, 1)], 1)])
def test_tenant_kpis_without_users_by_the_months_end(tables, created, total):
    t = tables(companies=[(7, "A", dt.datetime(2023, 1, 1))], company_users=[(i, 7, "u", "u@x.example", c) for i, c in enumerate(created)])
    rows = {r.metric_order: r.value for r in build_tenant_kpis(t, 7, dt.date(2024, 2, 1)).collect()}
    assert sorted(rows) == list(range(1, 19))
    assert rows[1] == total and rows[2] == rows[3] == rows[5] == rows[7] == rows[9] == 0


def test_points_need_three_numbers_each_and_nothing_after_the_list(spark):
    good = '[{"x":1,"y":2,"z":3}]'
    texts = [good, "[{'x':1,'y':2,'z':3}] ", '[{"x":1,"y":2}]', '[{"x":"a","y":2,"z":3}]', "[null]", good + " x", None, good + " x]", good + "," + good, good + "] [" + good]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, data string")
    assert [r.i for r in df.where(parse_points(F.col("data")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_text_after_a_payload_object_rules_it_out(spark):
    whole = '{"email":"a"}'
    after = [" x", " x}", ' {"b":1}', ',{"b":1}', '] {"b":1}', '} {"b":1}', "] [", ', "v":{}']
    for text, expected in [(whole, True), (f" {whole}\n", True), ("{}", True), ("[{}]", False), ("", False), *((whole + x, False) for x in after)]:
        df = spark.createDataFrame([(text,)], "p string")
        found = df.select(F.coalesce(is_json_object(F.col("p")), F.lit(False)), parsed(payload_fields(F.col("p"), "email"))).first()
        assert tuple(found) == (expected, expected), text


def test_decimals_have_no_exponent(spark):
    entry = "struct<name:string,value:string,text:string,number:bigint,decimalNumber:double,selectedValue:string>"
    df = spark.createDataFrame([(("n", None, None, None, x, None),) for x in (12345678.5, 0.0005, 2.5)], f"e {entry}")
    assert [r[0] for r in df.select(custom_value(F.col("e"))).collect()] == ["12345678.5", "0.0005", "2.5"]
