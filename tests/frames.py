"""Order-insensitive comparison of a Spark result with a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("companies", "plants", "plant_areas", "company_users", "company_logs", "area_objects",
          "color_labels", "endpoints", "crm_customers", "crm_id_map", "crm_deals", "crm_actions", "crm_pages")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in row))
    return out


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def compare(df, con, sql: str) -> str | None:
    """None when the multisets of rows and the column names agree, else a message."""
    cols, expected = rows_of_duck(con, sql)
    if list(cols) != list(df.columns):
        return f"columns differ: spark {df.columns} vs oracle {cols}"
    actual = rows_of_spark(df)
    if len(actual) != len(expected):
        return f"row counts differ: spark {len(actual)} vs oracle {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        if ra != re_:
            return f"first differing row: spark {ra} vs oracle {re_}"
    return None
