"""Parameter defaults shared by the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from tenantlens.functions.dates import parse_date_value
from tenantlens.sources.tables import SourceTables


def latest_log_date(t: SourceTables) -> _dt.date:
    """Newest request date: the default ``as_of`` of every trailing report.

    One scalar fetched to the driver; it then enters the plans as a literal so
    the date filters reach the scans.
    """
    if t.memo.get("latest_log_date") is None:
        logs = t.company_logs
        # Over a date-partitioned log table the partition column holds the date.
        newest = F.max("log_date") if "log_date" in logs.columns else F.max(F.to_date("created_at"))
        t.memo["latest_log_date"] = logs.agg(newest).first()[0]
    value = t.memo["latest_log_date"]
    if value is None:
        raise ValueError("the request log is empty; pass as_of explicitly")
    return value


def resolve_as_of(t: SourceTables, as_of=None) -> _dt.date:
    return parse_date_value(as_of) if as_of is not None else latest_log_date(t)


def resolve_run_date(t: SourceTables, run_date=None, as_of: _dt.date | None = None) -> _dt.date:
    """``run_date`` defaults to the newest request date, like a run right after the last load."""
    if run_date is not None:
        return parse_date_value(run_date)
    return as_of if as_of is not None else latest_log_date(t)


def default_tenant(t: SourceTables) -> int:
    """The lowest company id, used when a tenant report is run without one."""
    value = t.companies.agg(F.min("id")).first()[0]
    if value is None:
        raise ValueError("no companies; pass company_id explicitly")
    return int(value)


def log_date_range(t: SourceTables) -> tuple[_dt.date, _dt.date]:
    """First and last request dates (the default range of tenant reports)."""
    row = t.company_logs.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    return row[0], row[1]


_SQL_FOLDERS = ("plans", "streaming")


def _sql_path(name: str):
    import os

    root = os.path.dirname(os.path.dirname(__file__))
    for folder in _SQL_FOLDERS:
        path = os.path.join(root, folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    return None


def reference_sql(name: str) -> str:
    """Independent SQL (DuckDB dialect) that states what report ``name`` returns,
    kept beside the report code and used by the tests as an oracle."""
    with open(_sql_path(name), encoding="utf-8") as handle:
        return handle.read()


def has_reference_sql(name: str) -> bool:
    return _sql_path(name) is not None
