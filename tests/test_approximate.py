"""Approximate reports checked against brute-force exact answers."""

import math
import os

from pyspark.sql import functions as F

from tenantlens.plans import usage
from tenantlens.sources.tables import SourceTables


def test_monthly_active_estimates(spark, data_root):
    t = SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    est = usage.build_approx_monthly_active_users(t)
    exact = (t.company_logs.where((F.col("url") == "api/company/auth/me") & F.col("company_id").isNotNull()
                                  & F.col("company_user_id").isNotNull())
             .groupBy("company_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
             .agg(F.count_distinct("company_user_id").alias("exact")))
    rows = est.join(exact, ["company_id", "month"], "full").collect()
    assert rows and all(r.users_estimate is not None and r.exact is not None for r in rows)
    within = [abs(r.users_estimate - r.exact) <= 0.05 * r.exact for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r.users_estimate == r.exact for r in rows if r.exact < 100)


def test_daily_request_quantiles_rank_tolerance(spark, data_root):
    t = SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    got = {r.company_id: r for r in usage.build_approx_daily_request_quantiles(t).collect()}
    daily = (t.company_logs.where(F.col("company_id").isNotNull())
             .groupBy("company_id", F.to_date("created_at").alias("d"))
             .agg(F.count_distinct("id").alias("n")).collect())
    counts = {}
    for r in daily:
        counts.setdefault(r.company_id, []).append(r.n)
    assert set(got) == set(counts)
    for cid, values in counts.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, math.ceil(q * n))
            value = getattr(got[cid], field)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n), (cid, field)
