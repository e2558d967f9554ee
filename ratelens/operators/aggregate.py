"""Grouped aggregates: pooled sums and rates, endpoints of ordered groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import rate


def sum_or_zero(c: Column | str) -> Column:
    """Sum that treats NULL as 0 and gives 0 for a group of NULLs."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0))


def pooled_rate(
    df: DataFrame,
    keys: list[str],
    events: str = "deaths",
    population: str = "population",
    per: float = 100000.0,
    rate_name: str = "rate",
) -> DataFrame:
    """Summed events over summed population per ``per``, per group.

    A pooled rate is a ratio of sums, not a mean of rates.  Partial sums are
    combined on the map side before the shuffle, so a hot key costs one
    small partial row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(sum_or_zero(events).alias("events"), sum_or_zero(population).alias("population"))
        .withColumn(rate_name, rate(F.col("events"), F.col("population"), per))
    )


def first_by(value: Column, *order: Column) -> Column:
    """The value of the row that sorts first by ``order`` (NULL values kept)."""
    return F.min_by(value, F.struct(*order))


def last_by(value: Column, *order: Column) -> Column:
    """The value of the row that sorts last by ``order`` (NULL values kept)."""
    return F.max_by(value, F.struct(*order))
