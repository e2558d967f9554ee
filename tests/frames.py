"""Helpers to compare DataFrames with DuckDB results and to build inputs."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, duck_rel, rel_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within a tolerance."""
    assert spark_df.columns == duck_rel.columns
    left = normalised(spark_df.collect())
    right = normalised(duck_rel.fetchall())
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel_tol * max(1.0, abs(x)) + 1e-6, (a, b)
            else:
                assert x == y, (a, b)
