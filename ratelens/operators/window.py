"""Window operators over ordered series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import relative_change_pct, rising, round_half_even


def carried_pct_change(
    df: DataFrame,
    series: list[str],
    order: list[str],
    value: str,
    places: int = 2,
    carry_forward: bool = True,
    pct_name: str = "yoy_pct",
    rising_name: str = "rising",
) -> DataFrame:
    """Percent change of ``value`` against the previous row of its series.

    With ``carry_forward`` a NULL takes the latest earlier non-NULL value of
    the series first.  The change is NULL for the first row, when a side is
    NULL, or when the previous value is 0.  ``rising`` uses the unrounded
    change.  The window is partitioned by the series keys, so each series is
    one task's work and series are spread over the cluster.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    v = F.col(value)
    if carry_forward:
        v = F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = "_filled"
    change = relative_change_pct(F.col(filled), F.lag(F.col(filled)).over(w))
    return (
        df.withColumn(filled, v)
        .withColumn("_change", change)
        .withColumn(pct_name, round_half_even(F.col("_change"), places))
        .withColumn(rising_name, rising(F.col("_change")))
        .drop(filled, "_change")
    )
