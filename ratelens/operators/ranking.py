"""Top and bottom k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_and_bottom_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    reverse: list[Column],
    k: int,
    side_name: str = "side",
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` and the last ``k``.

    ``reverse`` must be ``order`` exactly reversed (direction and NULL
    placement), so that rank 1 of the ``lowest`` side is the last row.
    The lists may overlap when a group has fewer than ``2k`` rows.  Both
    ranks come from one pass over ``df``.
    """
    ranked = df.withColumn("_high", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).withColumn(
        "_low", F.row_number().over(Window.partitionBy(*group).orderBy(*reverse))
    )
    sides = F.filter(
        F.array(
            F.when(F.col("_high") <= k, F.struct(F.lit("highest").alias("side"), F.col("_high").alias("rank"))),
            F.when(F.col("_low") <= k, F.struct(F.lit("lowest").alias("side"), F.col("_low").alias("rank"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        ranked.filter((F.col("_high") <= k) | (F.col("_low") <= k))
        .withColumn("_side", F.explode(sides))
        .withColumn(side_name, F.col("_side.side"))
        .withColumn(rank_name, F.col("_side.rank"))
        .drop("_high", "_low", "_side")
    )
