"""Order-aware and multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("station_readings", "reading_lines", "sensor_documents")


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalize(rows, digits: int = 9):
    return [tuple(_norm_value(v, digits) for v in row) for row in rows]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff_multisets(got, want, digits: int = 9):
    """Rows only in ``got`` and rows only in ``want`` (as Counters)."""
    g, w = Counter(normalize(got, digits)), Counter(normalize(want, digits))
    return g - w, w - g
