"""Quality scores on held-out made-up documents, and the parts of the model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratelens.llm.quality import classify_quality, isotonic, text_statistics
from tests.llm.texts import documents, odd_documents, prose, rows_of


def test_held_out_documents_are_told_apart(spark):
    good = [prose(k, 40 + k % 90) for k in range(150)]
    bad = [" ".join(word.upper() + "!!" for word in prose(k, 60).split()) for k in range(75)]
    bad += [" ".join([prose(k, 2)] * 40) for k in range(75)]
    docs = documents(spark, rows_of(good + bad))
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    rows = [row for row in classify_quality(docs, labels).collect() if row["held_out"]]
    right = [row["predicted"] == int(row["doc_id"] < 150) for row in rows]
    assert len(rows) > 30 and np.mean(right) > 0.95
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_labels_of_held_out_documents_are_not_learnt(spark):
    docs = documents(spark, rows_of([prose(k, 30) for k in range(60)]))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    turned = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [sorted(map(tuple, classify_quality(docs, known).collect())) for known in (labels, turned)]
    assert scores[0] == scores[1]


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    rows = classify_quality(docs, labels).collect()
    assert len(rows) == docs.count() and {row["score"] for row in rows} == {0.5}
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_isotonic_steps_rise():
    outputs, good = np.arange(6.0), np.array([0, 2, 1, 0, 3, 4])
    knots, shares = isotonic(outputs, good, np.full(6, 4))
    assert np.all(np.diff(shares) > 0) and np.all(np.diff(knots) > 0)
    assert np.allclose(shares, [0.5 / 25, 6.5 / 25, 18.5 / 25, 24.5 / 25])
    # Steps of very different sizes stay in order too.
    _, shares = isotonic(np.arange(4.0), np.array([0, 0, 1000, 1]), np.array([1, 1000, 1000, 1]))
    assert np.all(np.diff(shares) >= 0)


def test_statistics_are_finite():
    for text in ("", " ", "x", "\n\n", "é" * 10, prose(1)):
        assert np.isfinite(text_statistics(text.encode())).all()
