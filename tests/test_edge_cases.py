"""Small hand-built inputs for the rules each report must keep.

All names, e-mail addresses and payloads below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tenantlens.functions import dates as D
from tenantlens.functions.labels import percent_half_up, percent_one_decimal, strip_newlines
from tenantlens.functions.requests import describe_request
from tenantlens.operators.crm import custom_field_map
from tenantlens.plans import daily, labels, measurements, scorecard, weekly
from tenantlens.plans.ingest import build_lookup_validation, merge_deals

T = dt.datetime
DAY = dt.date
SESSION = "api/company/auth/me"
LOGIN = "api/company/auth/login"
NOTICE = "api/company/get_information_list"


def log(i, company, user, url, ts, payload="{}", platform=1, plant=None, area=None):
    return (i, company, user, plant, area, platform, url, payload, ts)


def user(i, company, email, ts=T(2023, 1, 1), name=None):
    return (i, company, name or f"user{i}", email, ts)


def obj(i, kind, area, creator, ts, updated=None, deleted=None, platform=1, position=None, data=None, name="n"):
    return (i, kind, area, creator, name, platform, ts, updated or ts, deleted, position, data)


def test_object_master_joins_repeating_areas_last(tables):
    # Users of the plantless companies 2 and 3 both mark area 99. The object 4 comes twice, the
    # creator of 5 is unknown, 6 has none, and nobody's area is 55.
    t = tables(companies=[(i, f"C{i}", T(2020, 1, 1)) for i in (2, 3)],
               company_users=[user(5, 2, "a@x.example"), user(6, 3, "b@x.example"), user(None, 3, "c@x.example")],
               area_objects=[obj(1, "marker", 99, 5, T(2024, 1, 1)), obj(2, "marker", 99, 6, T(2024, 1, 1), name="a\r\nb"),
                             obj(3, "pipe", 99, 5, T(2024, 1, 1)), obj(4, "machine", 99, 6, T(2024, 1, 1), platform=None),
                             obj(4, "machine", 99, 6, T(2024, 1, 1), platform=None), obj(5, None, 99, 8, T(2024, 1, 1), name=None),
                             obj(6, "marker", 99, None, T(2024, 1, 1), T(2024, 2, 1)), obj(7, "marker", None, 5, T(2024, 1, 1)),
                             obj(8, "machine", 55, 6, T(2024, 1, 1))])
    master = daily.build_object_master(t)
    expected = [(1, "n", None, "web", 5), (2, "a  b", None, "web", 6), (3, "", None, "web", 5), (4, "n", None, None, 6),
                (4, "n", None, None, 6), (5, None, None, None, None), (6, "n", DAY(2024, 2, 1), "web", None)]
    found = [(r.company_id, (r.object_id, r.name, r.updated_date, r.deleted_from, r.user_id)) for r in master.collect()]
    assert sorted(found, key=repr) == sorted([(company, row) for company in (2, 3) for row in expected], key=repr)
    plan = master._jdf.queryExecution().optimizedPlan().toString()
    assert "plant_area_id" in next(line for line in plan.splitlines() if "Join" in line)


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 40), (29, 200), (1, 0), (0, 5)], "n long, d long")
    out = df.select(percent_half_up(F.col("n"), F.col("d")).alias("p"),
                    percent_one_decimal(F.col("n"), F.col("d")).alias("q")).collect()
    assert [r.p for r in out] == [58, 15, None, None]
    assert [r.q for r in out] == [57.5, 14.5, None, 0.0]


def test_week_keys_and_calendar_rows(spark):
    days = spark.createDataFrame([(DAY(2023, 1, 1),), (DAY(2023, 12, 31),), (DAY(2024, 12, 30),)], "d date")
    out = days.select(D.iso_week_key(F.col("d")).alias("iso"), D.sunday_week_key(F.col("d")).alias("sun"),
                      D.monday_of(F.col("d")).alias("mon")).collect()
    assert [(r.iso, r.sun) for r in out] == [(202252, 202301), (202352, 202353), (202501, 202452)]
    assert out[0].mon == DAY(2022, 12, 26)
    months = spark.createDataFrame([(DAY(2021, 2, 1),), (DAY(2024, 6, 1),), (DAY(2024, 9, 1),)], "m date")
    assert [r[0] for r in months.select(D.calendar_rows(F.col("m"))).collect()] == [4, 5, 6]
    assert [D.py_calendar_rows(d) for d in (DAY(2021, 2, 1), DAY(2024, 6, 1), DAY(2024, 9, 1))] == [4, 5, 6]


def test_text_helpers(spark):
    df = spark.createDataFrame([("a\r\nb",)], "s string")
    assert df.select(strip_newlines(F.col("s"))).first()[0] == "a  b"
    payloads = spark.createDataFrame([('{"plant_id": 1, "plant_area_id": 2}',), ('{"plant_id": null}',),
                                      ('{"plant_area_id": 5}',), ("not-json",)], "p string")
    out = payloads.select(describe_request(F.col("p"), F.lit(None).cast("string"), F.lit("Area")).alias("d"))
    assert [r.d for r in out.collect()] == [None, "プラント名: 未取得", "エリア名: Area", "not-json"]


def test_custom_field_values(spark):
    schema = ("c array<struct<name:string,value:string,text:string,number:bigint,decimalNumber:double,"
              "selectedValue:string>>")
    rows = [([("a", None, None, 0, None, None), ("b", None, "0", None, None, None),
              ("c", "first", None, None, None, None), ("c", None, None, 7, None, None),
              ("d", "", "", None, 1.5, None)],)]
    out = spark.createDataFrame(rows, schema).select(custom_field_map(F.col("c"))).first()[0]
    assert out == {"a": "", "b": "0", "c": "7", "d": "1.5"}
    kept = spark.createDataFrame(rows, schema).select(custom_field_map(F.col("c"), keep_zero=True)).first()[0]
    assert kept == {"a": "0", "b": "0", "c": "7", "d": "1.5"}


def test_measurements_need_eight_parsed_points(tables):
    eight = "[" + ",".join(f'{{"x":{i},"y":0,"z":{i}.5}}' for i in range(8)) + "]"
    quoted = eight.replace('"', "'")
    t = tables(area_objects=[obj(1, "measurement", 1, 1, T(2024, 1, 1), data='[{"x":1,"y":2,"z":3}]'),
                             obj(2, "measurement", 1, 1, T(2024, 1, 1), data=eight),
                             obj(3, "measurement", 1, 1, T(2024, 1, 1), data=quoted),
                             obj(4, "measurement", 1, 1, T(2024, 1, 1), data="[{x:1,"),
                             obj(5, "measurement", 1, 1, T(2024, 1, 1), data='{"x":1,"y":1,"z":1}')])
    heights = measurements.build_measurement_heights(t).collect()
    assert [r.id for r in heights] == [2, 3] and heights[0].z8 == 7.5
    points = measurements.build_measurement_points(t).collect()
    assert sorted({r.id for r in points}) == [1, 2, 3]


def test_notice_checks_go_to_the_first_login(tables):
    users = [user(1, 1, "x@client.example")]
    payload = '{"email": " X@Client.example "}'
    logs = [log(1, None, None, LOGIN, T(2024, 3, 1, 9), payload), log(2, None, None, LOGIN, T(2024, 3, 1, 10), payload),
            log(3, None, None, LOGIN, T(2024, 3, 1, 11), payload)]
    logs += [log(10 + i, 1, 1, NOTICE, T(2024, 3, 1, 12)) for i in range(5)]
    logs += [log(10, 1, 1, NOTICE, T(2024, 3, 1, 12))]  # a replayed copy of one request
    logs += [log(30, None, None, LOGIN, T(2024, 3, 1, 9), '{"email": "nobody@client.example"}')]
    t = tables(company_users=users, company_logs=logs)
    rows = daily.build_user_activity_log(t, DAY(2024, 3, 1)).collect()
    known = sorted((r.notice_checks for r in rows if r.user_id == 1), reverse=True)
    assert known == [5, 0, 0]
    assert [(r.user_id, r.notice_checks) for r in rows if r.user_id is None] == [(None, 0)]


def test_object_activity_staff_rules(tables):
    users = [user(1, 1, "a@client.example"), user(2, 1, "s@staff.vendorhost.example")]
    objects = [obj(1, "marker", 5, None, T(2024, 3, 1)), obj(2, "machine", 5, None, T(2024, 3, 1)),
               obj(3, "marker", 5, 2, T(2024, 3, 1)), obj(4, "pipe", 5, 2, T(2024, 3, 1)),
               obj(5, "marker", 5, 1, T(2024, 3, 1), deleted=T(2024, 3, 5)),
               obj(6, "simulation", 5, 1, T(2024, 3, 1), deleted=T(2024, 3, 2), platform=2),
               obj(7, "simulation", 5, 1, T(2024, 3, 1), deleted=T(2024, 3, 2), platform=2),
               obj(8, "simulation", 5, 1, T(2024, 3, 1), deleted=T(2024, 3, 2), platform=None)]
    t = tables(company_users=users, area_objects=objects)
    rows = {(r.kind, r.state, r.platform): r["count"]
            for r in daily.build_object_activity_daily(t, DAY(2024, 3, 31)).collect()}
    assert rows[("machine", "registered", "web")] == 1
    assert rows[("marker", "registered", "web")] == 1 and rows[("marker", "deleted", "web")] == 1
    assert ("marker", "updated", "web") not in rows and ("pipe", "registered", "web") not in rows
    assert rows[("simulation", "deleted", "app")] == 2 and rows[("simulation", "deleted", "unknown")] == 1


def test_scorecard_ratios_need_both_months(tables):
    users = [user(1, 1, "a@client.example", T(2023, 12, 1))]
    payload = '{"email": "a@client.example"}'
    logs = [log(1, None, None, LOGIN, T(2024, 1, 10), payload), log(2, None, None, LOGIN, T(2024, 3, 10), payload)]
    t = tables(companies=[(1, "Acme", T(2020, 1, 1))], company_users=users, company_logs=logs)
    feb = {r.metric: r.value for r in scorecard.build_monthly_scorecard(t, DAY(2024, 2, 1)).collect()}
    mar = {r.metric: r.value for r in scorecard.build_monthly_scorecard(t, DAY(2024, 3, 1)).collect()}
    assert feb["monthly_users"] == 0 and feb["monthly_mom_pct"] is None
    assert mar["monthly_users"] == 1 and mar["monthly_mom_pct"] is None
    assert mar["users_total"] == 1 and mar["users_new"] == 0 and mar["dwell_time"] is None


def test_total_and_new_add_up(data_root, spark):
    import os
    df = scorecard.total_and_new(spark, os.path.join(data_root, "sf0.01"))
    rows = df.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.company_id, r.kind), []).append((r.month, r.total, r.new))
    for series in by_key.values():
        series.sort()
        for (_, prev_total, _), (_, total, new) in zip(series, series[1:]):
            assert total - prev_total == new


def test_deal_merge_keeps_newest_and_reports_conflicts(spark):
    schema = "id bigint, name string, updatedAt string, amount bigint, customer struct<id:bigint,name:string>, " \
             "phase struct<id:bigint,name:string>"
    first = spark.createDataFrame([(1, "a", "2024-01-01T00:00:00+09:00", 10, (1, "c"), (1, "p")),
                                   (2, "b", "2024-01-01T00:00:00+09:00", 20, (1, "c"), (1, "p"))], schema)
    later = spark.createDataFrame([(1, "a2", "2024-01-02T00:00:00+09:00", 11, (1, "c"), (1, "p")),
                                   (2, "b2", "2024-01-01T00:00:00+09:00", 99, (1, "c"), (1, "p"))], schema)
    merged = merge_deals(later, merge_deals(first))
    assert sorted((r.id, r.name, r.conflict) for r in merged.collect()) == [(1, "a2", False), (2, "b", True), (2, "b2", True)]
    for same in (merge_deals(later, merged), merge_deals(first.unionByName(later))):
        assert sorted(map(tuple, same.collect())) == sorted(map(tuple, merged.collect()))


def test_lookup_validation_and_label_rejection(tables):
    t = tables(endpoints=[("u1", "area", "x"), ("u1", "area", "x"), ("u2", None, None)],
               crm_id_map=[("A", 1), ("B", 1), ("C", 2)],
               color_labels=[(1, "asset", 1, "#000000", [("ja", "a"), ("ja", "b"), ("en", "c")]),
                             (2, "marker", 1, None, [("en", "d"), ("fr", "e")]), (3, "asset", 1, None, None)])
    rows = {(r.table, r.lookup_key): r.occurrences for r in build_lookup_validation(t).collect()}
    assert rows == {("endpoints", "u1"): 2, ("crm_id_map", "1"): 2, ("color_labels", "1:ja"): 2}
    master = {r.label_id: r for r in labels.build_color_label_master(t).collect()}
    assert sorted(master) == [2, 3] and master[2].name_en == "d" and master[2].name_ja is None
    assert [r.label_id for r in labels.build_rejected_color_labels(t).collect()] == [1]


def test_weekly_trend_includes_week_of_as_of(tables):
    t = tables(companies=[(1, "Acme", T(2020, 1, 1))], plants=[(10, 1, "P")], plant_areas=[(5, 10, "A")],
               company_logs=[log(1, 1, 7, SESSION, T(2024, 3, 4, 9))])
    rows = weekly.build_weekly_trend(t, DAY(2024, 3, 4)).collect()
    weeks = sorted(r.week_start for r in rows)
    # as_of - 1 year is Saturday 2023-03-04, whose Monday-start week begins 2023-02-27.
    assert weeks[-1] == DAY(2024, 3, 4) and weeks[0] == DAY(2023, 2, 27)
    assert [r.users for r in rows if r.week_start == DAY(2024, 3, 4)] == [1]
    assert all(r.users is None for r in rows if r.week_start != DAY(2024, 3, 4))


def test_widen_custom_fields_keeps_names_and_fills_blanks(spark):
    from tenantlens.operators.crm import widen_custom_fields
    df = spark.createDataFrame(
        [(1, {"[業種] ": "製造", "Rank": "A"}, "x"), (2, {}, "y"), (3, None, "z")],
        "id bigint, custom_fields map<string,string>, tail string")
    wide = widen_custom_fields(df)
    assert wide.columns == ["id", "custom: Rank", "custom: [業種] ", "tail"]
    rows = {r["id"]: r for r in wide.collect()}
    assert rows[1]["custom: [業種] "] == "製造" and rows[2]["custom: Rank"] == "" and rows[3]["custom: Rank"] == ""
    fixed = widen_custom_fields(df, names=["Missing"])
    assert [r["custom: Missing"] for r in fixed.collect()] == ["", "", ""]


def test_login_streaks_runs_ties_and_current(tables):
    from tenantlens.plans.engagement import build_login_streaks
    users = [user(1, 1, "a@client.example"), user(2, 1, "b@client.example"),
             user(3, 1, "s@staff.vendorhost.example"), user(4, None, "n@client.example"), user(5, 1, None)]

    def login(i, email, ts):
        return log(i, None, None, LOGIN, ts, '{"email": "%s"}' % email)

    logs = [login(1, "a@client.example", T(2024, 1, 30, 9)), login(2, "A@Client.example ", T(2024, 1, 31, 9)),
            login(3, "a@client.example", T(2024, 2, 1, 23)), login(3, "a@client.example", T(2024, 2, 1, 23)),
            login(4, "a@client.example", T(2024, 2, 1, 8)),
            login(5, "a@client.example", T(2024, 6, 10, 9)), login(6, "a@client.example", T(2024, 6, 11, 9)),
            login(7, "a@client.example", T(2024, 6, 12, 9)),
            login(8, "b@client.example", T(2024, 12, 30, 9)), login(9, "b@client.example", T(2024, 12, 31, 9)),
            login(10, "b@client.example", T(2024, 3, 1, 9)), login(11, "b@client.example", T(2024, 3, 2, 9)),
            login(12, "b@client.example", T(2023, 12, 30, 9)),  # the day before the trailing year
            login(13, "s@staff.vendorhost.example", T(2024, 12, 31, 9)),
            login(14, "n@client.example", T(2024, 12, 31, 9)),
            login(15, "nobody@client.example", T(2024, 12, 31, 9)),
            log(16, None, None, LOGIN, T(2024, 12, 31, 9), "not-json")]
    t = tables(company_users=users, company_logs=logs)
    rows = {r.user_id: r for r in build_login_streaks(t, DAY(2024, 12, 31)).collect()}
    assert sorted(rows) == [1, 2, 4]
    a, b, n = rows[1], rows[2], rows[4]
    # 30 Jan - 1 Feb and 10 - 12 Jun are both three days; the later run wins the tie.
    assert (a.login_days, a.longest_streak, a.longest_streak_end, a.current_streak, a.last_login) == \
        (6, 3, DAY(2024, 6, 12), 0, DAY(2024, 6, 12))
    assert (b.login_days, b.longest_streak, b.longest_streak_end, b.current_streak) == (4, 2, DAY(2024, 12, 31), 2)
    assert n.company_id is None and (n.login_days, n.current_streak) == (1, 1)


def test_object_lifecycle_monthly_books_each_event_to_its_month(tables):
    from tenantlens.plans.engagement import build_object_lifecycle_monthly
    objs = [obj(1, "marker", 10, 1, T(2024, 1, 5)),
            obj(2, "marker", 10, 1, T(2024, 1, 6), updated=T(2024, 3, 1)),
            obj(3, "marker", 10, 1, T(2024, 1, 7), updated=T(2024, 2, 1), deleted=T(2024, 2, 1)),
            obj(4, "machine", 10, None, T(2024, 2, 9), position=1.5),
            obj(5, "marker", 99, 1, T(2024, 1, 5))]  # area outside the hierarchy
    t = tables(companies=[(1, "C", T(2020, 1, 1))], plants=[(100, 1, "P")], plant_areas=[(10, 100, "A")],
               area_objects=objs)
    got = {(r.kind, r.month): (r.created, r.edited, r.deleted)
           for r in build_object_lifecycle_monthly(t).collect()}
    assert got == {("marker", DAY(2024, 1, 1)): (3, 0, 0), ("marker", DAY(2024, 2, 1)): (0, 0, 1),
                   ("marker", DAY(2024, 3, 1)): (0, 1, 0), ("machine", DAY(2024, 2, 1)): (1, 0, 0)}
