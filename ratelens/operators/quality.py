"""Data-quality checks that return their violations as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], separator: str = " | ") -> DataFrame:
    """Key values (all parts non-NULL) that occur more than once.

    Returns ``key_text`` (the parts as text joined by ``separator``) and
    ``occurrences``.
    """
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.concat_ws(separator, *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            "occurrences",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint")
    )
