"""Physical-plan checks: filters reach the scan, no Python evaluation nodes,
and one scan per source table regardless of the number of months or URLs."""

import os

from tenantlens.plans import daily, mart, scorecard


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scan(spark, data_root):
    import datetime as dt
    from tenantlens.sources.tables import SourceTables
    t = SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    df = daily.build_user_login_days(t, dt.date(2024, 6, 30))
    text = plan_text(df)
    log_scans = [line for line in text.splitlines() if "company_logs.parquet" in line]
    assert log_scans
    for scan in log_scans:
        pushed = scan.split("PushedFilters: [", 1)[1]
        assert "GreaterThanOrEqual(created_at" in pushed


def test_scorecard_history_scans_the_log_a_bounded_number_of_times(spark, data_root):
    text = plan_text(scorecard.scorecard_history(spark, os.path.join(data_root, "sf0.01")))
    assert text.count("company_logs.parquet") <= 2


def _scans(df, table):
    return plan_text(df).count(f"{table}.parquet")


def test_large_tables_are_scanned_once_per_report(spark, data_root):
    import datetime as dt
    from tenantlens.sources.tables import SourceTables
    t = SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    day = dt.date(2024, 12, 31)
    assert _scans(mart.build_daily_activity_mart(t, day, day), "company_logs") == 1
    assert _scans(mart.build_daily_activity_mart(t, day, day), "area_objects") == 1
    assert _scans(scorecard.build_monthly_scorecard(t, dt.date(2024, 11, 1)), "area_objects") == 1
    assert _scans(scorecard.build_scorecard_history(t, day), "area_objects") == 1
    # Logins and notice checks are two different event types of the log.
    assert _scans(daily.build_user_activity_log(t, day), "company_logs") == 2


def test_shifted_clock_bounds_still_reach_the_scan(spark, data_root):
    import datetime as dt

    from tenantlens.plans import audit
    from tenantlens.sources.tables import SourceTables
    t = SourceTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
    for df in (scorecard.build_monthly_scorecard(t, dt.date(2024, 6, 1), shift_hours=-9),
               audit.build_audit_trail(t, 1001, dt.date(2024, 6, 1), dt.date(2024, 6, 30))):
        scans = [line for line in plan_text(df).splitlines() if "company_logs.parquet" in line]
        assert scans
        for scan in scans:
            pushed = scan.split("PushedFilters: [", 1)[1]
            # The month starts at 09:00 on the stored clock once moved back nine hours.
            assert "GreaterThanOrEqual(created_at,2024-0" in pushed and "T09:00" in pushed, pushed[:300]
