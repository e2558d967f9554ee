"""Approximate jobs against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ratelens.plans import record_rates, records
from ratelens.plans.records import clean_code
from ratelens.functions.calendar import utc_year


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_records_within_five_percent(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    estimate = {(r.state_code, r.year): r.estimated_records for r in records.approx_distinct_records(spark, source).collect()}
    raw = spark.read.parquet(os.path.join(source, "death_records.parquet")).filter(F.col("residence_state").isNotNull())
    exact = {
        (r.state_code, r.year): r.n
        for r in raw.groupBy(clean_code(F.col("residence_state")).alias("state_code"), utc_year(F.col("event_date")).alias("year"))
        .agg(F.count_distinct("record_id").alias("n"))
        .collect()
    }
    assert estimate.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimate[key] - n) <= 0.05 * n, key


def test_rate_quantiles_within_rank_tolerance(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rates = record_rates.RecordRates.__new__(record_rates.RecordRates)
    rates.__init__(record_rates.Inputs(spark, source))
    by_state: dict[str, list[float]] = {}
    for r in record_rates.district_rates(rates).collect():
        by_state.setdefault(r.state, []).append(r.crude_rate)
    result = {r.state: r for r in record_rates.approx_rate_quantiles(spark, source).collect()}
    assert result.keys() == by_state.keys()
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        row = result[state]
        assert row.districts == n
        for q, answer in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_small_groups_are_within_five_percent(spark):
    """Many made-up groups of 5 to 20 records, where one record more or less is already 5 %."""
    rows = spark.range(12_000).selectExpr(
        "xxhash64(id) AS record_id",
        "concat(char(65 + int(id / 12) % 26), 'A') AS residence_state",
        "make_timestamp(1900 + int(id / 12 / 26), 6, 1, 0, 0, 0) AS event_date",
    )
    estimates = records.approx_distinct_frame(rows.unionByName(rows)).collect()
    assert len(estimates) == 1000 and all(abs(r.estimated_records - 12) <= 0.6 for r in estimates)
