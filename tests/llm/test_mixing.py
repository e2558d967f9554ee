"""Proportional fitting meets its targets, and samples follow the probabilities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratelens.llm.mixing import DIMENSIONS, TOLERANCE, fit_cells, largest_miss, sample_to_targets, topic_of
from ratelens.llm.workspace import Workspace
from tests.llm.texts import documents, odd_documents


def test_fitted_cells_meet_all_targets(spark):
    cells = spark.createDataFrame(
        [(s, l, t, 10.0 + 7 * k) for k, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in "pq")],
        "source string, language string, topic string, tokens double",
    )
    wanted = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "language": {"x": 0.7, "y": 0.3}, "topic": {"p": 0.9, "q": 0.1}}
    targets = {
        name: spark.createDataFrame(list(values.items()), f"{name} string, target double") for name, values in wanted.items()
    }
    fitted = fit_cells(cells, targets, Workspace(spark, "test-mixing")).cache()
    assert largest_miss(fitted, list(DIMENSIONS)) <= TOLERANCE
    for name, values in wanted.items():
        shares = {row[name]: row["share"] for row in fitted.groupBy(name).agg(F.sum("fitted").alias("share")).collect()}
        assert shares == pytest.approx(values, rel=2 * TOLERANCE)


def test_samples_follow_probabilities(spark):
    rows = [(k, "some words here", "en", "big" if k % 10 else "small", 15) for k in range(8000)]
    docs = documents(spark, rows)
    sampled = sample_to_targets(docs, temperature=0.5, probability_column="chance")
    found = {row["source"]: row for row in sampled.groupBy("source").agg(F.count("*").alias("n"), F.max("chance").alias("p")).collect()}
    assert found["small"]["p"] == pytest.approx(1) and found["small"]["n"] == 800
    assert found["big"]["p"] == pytest.approx(1 / 3, rel=0.01)
    assert found["big"]["n"] == pytest.approx(7200 / 3, rel=0.08)


def test_a_tiny_cell_repeats_and_thins_no_other(spark):
    rows = [(k, "some words here", "en", "rare" if k == 0 else "usual", 15) for k in range(2501)]
    sampled = sample_to_targets(documents(spark, rows), temperature=0.5, probability_column="chance")
    found = {row["source"]: row for row in sampled.groupBy("source").agg(F.count("*").alias("n"), F.max("chance").alias("p")).collect()}
    assert found["usual"]["n"] == 2500 and found["rare"]["n"] == pytest.approx(50, abs=1)
    assert found["usual"]["p"] == pytest.approx(1) and found["rare"]["p"] == 1


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    result = sample_to_targets(docs, temperature=1.0)
    assert result.columns == docs.columns
    with_words = docs.filter(F.col("text").rlike(r"\S"))
    assert sorted(map(str, result.collect())) == sorted(map(str, with_words.collect()))
    assert sample_to_targets(docs.limit(0)).count() == 0


def test_first_matching_topic_counts(spark):
    df = spark.createDataFrame([("My TOKEN and licence",), ("plain",), ("License, token",)], "text string")
    topics = {"legal": ["license"], "technical": ["token"]}
    assert [row[0] for row in df.select(topic_of(F.col("text"), topics)).collect()] == ["technical", "general", "legal"]
