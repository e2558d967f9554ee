"""Published tables can be read by name, and keep their rows when a write fails."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratelens.plans import compare, publish
from ratelens.sources import storage


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_names_follow_the_latest_whole_version(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    name = f"{storage.database_name(source)}.mart_rate_gap"
    for _ in range(2):
        publish.publish_marts(spark, source)
        assert rows(spark.table(name)) == rows(compare.rate_gap_crude(spark, source))
    storage.publish_tables(spark, source, {"mart_rate_gap": compare.rate_gap_crude(spark, source).limit(3)})
    assert spark.table(name).count() == 3
    failing = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("int").alias("year"))
    with pytest.raises(Exception, match="made to fail"):
        storage.publish_tables(spark, source, {"mart_rate_gap": failing})
    assert spark.table(name).count() == 3
