"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "access_lines",
    "log_segments",
    "host_map",
    "endpoints",
    "periods",
    "request_log",
    "hourly_stats",
    "rollup_legacy",
    "events",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if type(value) is datetime.date:
        return pd.Timestamp(value)  # as DuckDB's dates arrive
    if hasattr(value, "item"):
        return _normal(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]


def _key(row: tuple):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(actual: list[tuple], expected: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Describe how two row multisets differ; empty when they match."""
    if len(actual) != len(expected):
        return [f"row count {len(actual)} != {len(expected)}"]
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    found = []
    for a, e in zip(actual, expected):
        if not all(_same(x, y) for x, y in zip(a, e)):
            found.append(f"{a} != {e}")
            if len(found) >= limit:
                break
    return found
