"""Visits, retention, tenant isolation, name links and the handed-out scorecard on small made-up rows."""

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from tenantlens.operators.similar import similar_texts
from tenantlens.plans.crm_links import build_crm_link_candidates
from tenantlens.plans.engagement import build_dwell_time, build_retention_cohorts
from tenantlens.plans.isolation import build_cross_tenant_access
from tenantlens.plans.scorecard import build_monthly_scorecard, build_scorecard_display

ME = "api/company/auth/me"


def request(i, company, user, at, url="api/x", payload="{}", plant=None, area=None):
    return (i, company, user, plant, area, 1, url, payload, dt.datetime.fromisoformat(at))


def test_a_gap_of_exactly_thirty_minutes_continues_a_visit(tables):
    t = tables(company_logs=[
        request(1, 1, 7, "2024-01-31 23:40:00"), request(2, 1, 7, "2024-02-01 00:10:00"),  # exactly 30 minutes, over a month's end
        request(2, 1, 7, "2024-02-01 00:10:00"),  # a repeated row
        request(3, 1, 7, "2024-02-01 00:40:00.000001"),  # a microsecond too late
        request(4, 1, 8, "2024-02-01 00:41:00"), request(5, None, 8, "2024-02-01 00:50:00"), request(6, 1, None, "2024-02-01 00:50:00"),
        request(7, 2, 7, "2024-02-01 00:20:00")])
    found = {(r.company_id, str(r.month)): tuple(r)[2:] for r in build_dwell_time(t, dt.timedelta(minutes=30)).collect()}
    assert found == {(1, "2024-01-01"): (1, 1, 30.0), (1, "2024-02-01"): (2, 2, 0.0), (2, "2024-02-01"): (1, 1, 0.0)}


def test_visits_equal_a_walk_through_each_users_requests(tables):
    choose = random.Random(2)
    start = dt.datetime(2024, 3, 30)
    rows = [request(i, choose.randint(1, 2), choose.randint(1, 3), str(start + dt.timedelta(seconds=choose.randint(0, 400_000)))) for i in range(900)]
    expected = {}
    for key in {r[1:3] for r in rows}:
        times = sorted(r[8] for r in rows if r[1:3] == key)
        visits = [[times[0], times[0]]]
        for at in times[1:]:
            if at - visits[-1][1] > dt.timedelta(minutes=7):
                visits.append([at, at])
            visits[-1][1] = at
        for first, last in visits:
            users, count, seconds = expected.setdefault((key[0], first.replace(day=1).date()), (set(), [], []))
            users.add(key[1]), count.append(1), seconds.append((last - first).total_seconds())
    found = {(r.company_id, r.month): (r.users, r.visits, round(r.dwell_minutes, 6)) for r in build_dwell_time(tables(company_logs=rows), dt.timedelta(minutes=7)).collect()}
    assert found == {k: (len(u), len(c), round(sum(s) / 60, 6)) for k, (u, c, s) in expected.items()}


def test_retention_counts_months_without_activity(tables):
    def user(i, company, email, day):
        return (i, company, "n", email, dt.datetime.fromisoformat(day))

    t = tables(company_users=[user(1, 1, "a@x", "2024-01-31"), user(2, 1, None, "2024-01-02"), user(3, 1, "b@Staff.vendorhost.example", "2024-01-02"),
                              user(4, 1, "c@x", "2024-01-05"), user(5, 2, "d@x", "2024-03-09 12:00:00"), user(6, 2, "e@x", "2024-03-11")],
               company_logs=[request(1, 1, 1, "2024-01-01", ME), request(2, 1, 1, "2024-03-10 23:00:00", ME), request(2, 1, 1, "2024-03-10 23:00:00", ME),
                             request(3, 1, 2, "2024-03-01", ME), request(4, 2, 4, "2024-02-01", ME), request(5, 1, 4, "2024-03-11", ME),
                             request(6, 1, 3, "2024-02-01", ME), request(7, 2, 5, "2024-02-01", ME), request(8, 1, 4, "2024-02-01")])
    found = sorted(tuple(r) for r in build_retention_cohorts(t, dt.date(2024, 3, 10)).collect())
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert found == [(january, 0, 3, 1, 33.3), (january, 1, 3, 0, 0.0), (january, 2, 3, 2, 66.7), (march, 0, 1, 0, 0.0)]


def test_ids_in_the_payload_name_companies_too(tables):
    at = "2024-01-01"
    t = tables(company_users=[(7, 1, "n", "e", dt.datetime(2024, 1, 1)), (8, None, "n", "e", dt.datetime(2024, 1, 1))],
               plants=[(10, 1, "p"), (20, 2, "q")], plant_areas=[(100, 10, "a"), (200, 20, "b"), (300, 99, "c")],
               company_logs=[request(1, 1, 7, at, payload='{"plant_id":10,"plant_area_id":"100"}'), request(2, 1, 7, at, payload='{"plant_area_id":"200"}'),
                             request(2, 1, 7, at, payload='{"plant_area_id":"200"}'), request(3, 2, 7, at), request(4, None, None, at, plant=10, area=200),
                             request(5, 1, 7, at, payload='{"plant_id":20}', plant=10), request(6, 1, 8, at, payload='{"plant_id":20} x}'),
                             request(7, 1, 99, at, area=300), request(8, 1, None, at, payload='{"plant_id":20}'), request(9, None, 7, at, payload='{"plant_id":null}')])
    found = {r.log_id: tuple(r)[3:] for r in build_cross_tenant_access(t).collect()}
    assert found == {2: (1, 1, None, 2), 3: (2, 1, None, None), 4: (None, None, 1, 2), 8: (1, None, 2, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    choose = random.Random(6)
    texts = ["".join(choose.choices("abc社é😀", k=choose.choice([1, 5, 9, 10, 11, 19, 20, 21, 33, 40]))) for _ in range(70)]
    for text in texts[:60]:
        near = list(text)
        for _ in range(choose.randint(0, len(near) // 9)):
            at = choose.randrange(len(near) + 1)
            near[at:at + choose.randint(0, 1)] = choose.choice(["", "z", "a"])
        texts.append("".join(near))
    left, right = texts[::2], texts[1::2] + texts[:9]
    frame = lambda rows: spark.createDataFrame([(x,) for x in [*rows, None, ""]], "text string")
    for one_in in (10, 4):
        found = {tuple(r) for r in similar_texts(frame(left), frame(right), one_in).collect()}
        expected = {(a, b, edits(a, b)) for a in left for b in right if a and b and edits(a, b) * one_in <= max(len(a), len(b))}
        assert found == expected and len({e for *_, e in expected}) > 2


def test_link_candidates_of_the_extract_equal_a_comparison_of_all_names(spark, data_root):
    from tenantlens.sources.tables import SourceTables

    def plain(name):
        return "".join(unicodedata.normalize("NFKC", name or "").lower().split()).replace("株式会社", "")

    t = SourceTables.from_folder(spark, f"{data_root}/sf0.1")
    # Made up: names that differ from a company's in width, legal form or a character.
    more = t.companies.limit(40).select((F.col("id") + 9_000_000).alias("id"), F.concat(F.lit("株式会社　"), F.upper("name"), F.when(F.col("id") % 2 == 0, "Ｘ").otherwise("")).alias("name"))
    t = t.with_frames(crm_customers=t.crm_customers.unionByName(more, allowMissingColumns=True))
    companies = [(r.id, r.name) for r in t.companies.collect()]
    known = {name for _, name in companies}
    linked = {r.customer_id for r in t.crm_id_map.collect() if r.company_name in known}
    expected = set()
    for r in t.crm_customers.collect():
        if r.id not in linked and plain(r.name):
            for i, name in companies:
                a, b = plain(r.name), plain(name)
                if b and abs(len(a) - len(b)) * 10 <= max(len(a), len(b)) and edits(a, b) * 10 <= max(len(a), len(b)):
                    expected.add((r.id, r.name, i, name, edits(a, b)))
    found = [tuple(r) for r in build_crm_link_candidates(t).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) >= 20


def test_scorecard_as_handed_out(spark, tables):
    users = [(i, 1, "n", f"u{i}@x", dt.datetime(2024, 1, 1 + i)) for i in range(4)] + [(9, 2, "n", "z@x", dt.datetime(2024, 2, 3))]
    logins = [request(i, None, None, day, "api/company/auth/login", '{"email":"u%d@x"}' % user)
              for i, (day, user) in enumerate([("2024-01-03", 0), ("2024-01-04", 0), ("2024-02-05", 0), ("2024-02-05", 1), ("2024-02-06", 2)])]
    t = tables(companies=[(1, "A", dt.datetime(2024, 1, 1)), (2, None, dt.datetime(2024, 1, 1))], company_users=users, company_logs=logins)
    month = dt.date(2024, 2, 1)
    shown = {(r.company_id, r.metric_order): (r.item, r.display) for r in build_scorecard_display(t, month).collect()}
    values = {(r.company_id, r.metric_order): r.value for r in build_monthly_scorecard(t, month).collect()}
    assert shown.keys() == values.keys() and len(shown) == 46
    assert shown[1, 1] == ("ユーザー登録数（合計）", "4") and shown[1, 2][1] == "0"
    assert shown[1, 3] == ("日間平均ログイン人数", "0.1034")  # three user-days in 29 days
    assert shown[1, 4][1] == f"{values[1, 4]:.0f}%" == "160%" and shown[1, 8] == ("月間ログイン人数（前月比）", "300%")
    assert [shown[2, k][1] for k in (1, 2, 3, 4, 8, 18, 19, 23)] == ["1", "1", "0", "0", "0", "0", "", ""]
    assert shown[1, 23][0] == "滞在時間"
