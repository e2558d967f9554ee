"""Joins with dimension tables; Spark's statistics and adaptive execution choose how they run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_code(df: DataFrame, codes: DataFrame, key: str = "state", code: str = "abbrev") -> DataFrame:
    """Add the code of each row's ``key``; rows without an exact match drop out."""
    return df.join(codes.select(key, code).dropna(subset=[key]).dropDuplicates([key]), key, "inner")


def distinct_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of a dimension."""
    return dimension.select(key).dropna().distinct()


def members_of(rows: DataFrame, keys: list[str], column: str, values: list[str]) -> DataFrame:
    """Distinct ``keys`` of rows whose ``column`` is one of ``values``."""
    return rows.filter(F.col(column).isin(*values)).select(*keys).distinct()
