"""Helpers for comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 6))
    if isinstance(value, (bool, int)):
        return (1, float(value))
    return (2, str(value))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], label: str = "") -> None:
    """Order-insensitive comparison of two row lists (floats compared with tolerance)."""
    assert len(spark_rows) == len(sql_rows), f"{label}: {len(spark_rows)} rows vs {len(sql_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(r) for r in sql_rows), key=lambda r: tuple(_key(v) for v in r))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)), f"{label}: {x} != {y}"
