"""Properties: results do not depend on row order or partitioning, and
pooled rates lie between their cells' rates when nothing is suppressed."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelens.operators.aggregate import pooled_rate
from ratelens.operators.latest import latest_per_key
from tests.frames import normalised

cells = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 500), st.integers(1, 100000)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=cells, partitions=st.integers(1, 5))
def test_pooled_rate_is_order_free_and_bounded(spark, rows, partitions):
    df = spark.createDataFrame(rows, "area string, deaths long, population long")
    a = pooled_rate(df, ["area"]).collect()
    b = pooled_rate(df.repartition(partitions).orderBy(F.rand(seed=partitions)), ["area"]).collect()
    assert normalised(a) == normalised(b)
    for r in a:
        own = [d / p * 100000 for area, d, p in rows if area == r.area]
        assert min(own) - 1e-9 <= r.rate <= max(own) + 1e-9


versions = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows=versions)
def test_latest_per_key_is_idempotent(spark, rows):
    # Copies of one (key, version) must be identical, so the value depends on both only.
    rows = [(k, v, f"{k}-{v}" if (k + v) % 3 else None) for k, v in rows]
    df = spark.createDataFrame(rows, "k int, v int, value string")
    once = latest_per_key(df, ["k"], "v")
    twice = latest_per_key(once.unionByName(df), ["k"], "v")
    assert normalised(once.collect()) == normalised(twice.collect())
    expected = {}
    for k, v, value in rows:
        if k not in expected or v > expected[k][0]:
            expected[k] = (v, value)
    assert {r.k: (r.v, r.value) for r in once.collect()} == expected
