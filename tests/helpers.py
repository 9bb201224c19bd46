"""Comparison helpers: Spark results against DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "segment_rules", "cluster_centers")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(value, places):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return (2, "nan")
        return (1, round(f, places) + 0.0)
    if isinstance(value, dt.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (3, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v, places) for v in value))
    return (5, str(value))


def normalize(rows, places: int = 6):
    return sorted(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] != y[0]:
            return False
        if x[0] == 1:
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x[0] == 4:
            if not _close(x[1], y[1]):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, con, sql: str, places: int = 4):
    """Spark and DuckDB results equal as multisets; floats within 1e-9 relative."""
    got = normalize(spark_rows(df), places)
    want = normalize(con.sql(sql).fetchall(), places)
    exact_got = normalize(spark_rows(df), 9)
    exact_want = normalize(con.sql(sql).fetchall(), 9)
    if len(got) == len(want) and all(
            _close(a, b) for a, b in zip(sorted(exact_got), sorted(exact_want))):
        return
    if got != want:
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
