"""Join rows with facts about their keys where a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many of all rows is hot, so there are fewer
# hot keys than this, whatever the size of the data.
HOT_SHARE = 1000
# Tasks over which the rows of a hot key are dealt.
PARTS = 64


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str, uses: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key``.

    ``uses`` is the column of ``facts`` that counts the rows of a key.  Rows
    of a hot key are dealt over several tasks by ``spread_by``, and its facts
    go to each of them.  ``facts`` is read three times and should be a
    written table.
    """
    total = facts.agg(F.sum(uses)).first()[0] or 0
    is_hot = F.col(uses) * HOT_SHARE > total
    hot = F.broadcast(facts.filter(is_hot).select(key, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")).otherwise(0)
    dealt = rows.join(hot, key, "left").withColumn("_part", part).drop("_hot")
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(facts.withColumn("_part", F.explode(parts)), [key, "_part"]).drop("_part")
