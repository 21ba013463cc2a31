"""Several datasets published together: tenant offboarding and the nightly usage reports."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tenantlens.plans.export import usage_reports_refresh
from tenantlens.plans.offboarding import TABLES, handed_over, offboard_tenant, remaining_tables, split_tenant, tenant_offboarding
from tenantlens.sources.tables import SourceTables

AT = dt.datetime(2024, 1, 1)


def new_dir():
    return tempfile.mkdtemp(prefix="tenantlens-sets-")


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_both_parts_of_a_split_add_up_to_each_table(spark, data_root, scale):
    folder, target = os.path.join(data_root, scale), new_dir()
    t = SourceTables.from_folder(spark, folder)
    counts = {r.table_name: (r.exported_rows, r.kept_rows) for r in tenant_offboarding(spark, folder, 1001, target).collect()}
    rest = remaining_tables(spark, target)
    for name in TABLES:
        gone = handed_over(spark, target, name)
        assert counts[name] == (gone.count(), rest.table(name).count()), name
        assert same_rows(gone.unionByName(rest.table(name)), t.table(name)), name
    assert counts["company_logs"][0] and counts["company_users"][0]
    again = new_dir()
    offboard_tenant(rest, 1001, again)
    assert all(handed_over(spark, again, name).isEmpty() for name in TABLES)
    assert all(same_rows(remaining_tables(spark, again).table(name), rest.table(name)) for name in TABLES)


def test_requests_without_a_company_follow_their_user_or_address(tables):
    def log(i, company, user, email):
        return (i, company, user, None, None, 1, "u", '{"email":"%s"}' % email, AT)

    t = tables(companies=[(1, "A", AT), (2, "B", AT)], plants=[(10, 1, "p"), (20, 2, "q")], plant_areas=[(100, 10, "a"), (200, 20, "b"), (300, 99, "c")],
               company_users=[(7, 1, "n", " Ann@x.example", AT), (8, 2, "m", "bob@x.example", AT), (9, 1, "o", None, AT)],
               company_logs=[log(1, 1, 8, ""), log(2, 2, 7, "ann@x.example"), log(3, None, 7, ""), log(3, None, 7, ""), log(4, None, 8, "ANN@x.example "),
                             log(5, None, None, "ann@x.example"), log(6, None, None, "bob@x.example"), log(7, None, None, "")],
               area_objects=[(i, "marker", area, 7, "m", 1, AT, AT, None, None, None) for i, area in enumerate([100, 200, 300, 100])])
    left = {name: sorted(r.id for r in part.where(F.col("part") == "exported").collect()) for name, part in split_tenant(t, 1).items()}
    assert left == {"companies": [1], "plants": [10], "plant_areas": [100], "company_users": [7, 9], "company_logs": [1, 3, 3, 4, 5],
                    "area_objects": [0, 3], "color_labels": []}
    assert all(part.where(F.col("part") == "exported").isEmpty() for part in split_tenant(t, 77).values())
