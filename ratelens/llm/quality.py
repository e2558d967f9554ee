"""Quality scores of documents from statistics of their texts.

Random Fourier features of the standardised statistics approximate a Gaussian
kernel, so a linear model on them draws curved boundaries.  Its ridge weights
solve normal equations summed over partitions, and isotonic regression on
held-back labels turns the model's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.shingles import word_hashes
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

FOURIER_FEATURES = 256
# Distance, in standard deviations per square root of a statistic, at which similarity falls off.
BANDWIDTH = 1.0
RIDGE = 1e-3
# At most about this many labelled documents are used to fit; scores cover all documents.
MAX_LABELLED = 2_000_000
# Partial sums of the normal equations sent to the driver.
PARTIAL_SUMS = 16
# Documents scored at least this are predicted to be good.
GOOD_SCORE = 0.3

_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LOWER = np.isin(np.arange(256), list(range(97, 123)))
_DIGIT = np.isin(np.arange(256), list(range(48, 58)))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STOPS = np.isin(np.arange(256), list(b".,;:?'\"()-"))
_SIGNS = np.arange(256) < 128
_SIGNS &= ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOPS)
STATISTICS = 15


def text_statistics(text: bytes) -> np.ndarray:
    """Shape, alphabet and repetition of a UTF-8 text as numbers, all 0 for an empty one."""
    found = np.zeros(STATISTICS)
    if not text:
        return found
    uses = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    found[:6] = [uses[group].sum() / len(text) for group in (_UPPER, _LOWER, _DIGIT, _SPACE, _STOPS, _SIGNS)]
    lines = text.split(b"\n")
    found[6] = np.log1p(len(text))
    found[7] = len(set(lines)) / len(lines)
    found[8] = np.log(len(text) / len(lines))
    words = word_hashes(text)
    if len(words):
        ordered = np.sort(words)
        edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        repeats = np.diff(np.append(edges, len(words)))
        found[9] = np.log(len(text) / len(words))
        found[10] = len(edges) / len(words)
        found[11] = repeats.max() / len(words)
        found[12] = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
        found[13] = np.log(len(words)) - np.log(len(edges))
        found[14] = uses[_SIGNS].sum() / len(words)
    return found


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row of ``docs``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(describe, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Weights on random Fourier features, and the calibration of their sum."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.deviation) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality, 0 to 1, for each row of statistics."""
        return np.interp(self.output(statistics), self.knots, self.probabilities)


def fourier_features(standardised: np.ndarray) -> np.ndarray:
    """Random features whose products approximate a Gaussian kernel, and a constant."""
    drawn = np.random.default_rng(11)
    scale = BANDWIDTH * np.sqrt(standardised.shape[1])
    frequencies = drawn.normal(size=(standardised.shape[1], FOURIER_FEATURES)) / scale
    phases = drawn.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    features = np.cos(np.clip(standardised, -8, 8) @ frequencies + phases) * np.sqrt(2 / FOURIER_FEATURES)
    return np.hstack([features, np.ones((len(features), 1))])


def isotonic(outputs: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps that fit the share ``good / total`` best, as knots to interpolate between.

    ``outputs`` is ascending.  Adjacent steps out of order are pooled.
    """
    pools: list[list[float]] = []
    for output, hits, rows in zip(outputs, good, total):
        pools.append([output * rows, hits, rows])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    steps = np.array(pools, float).reshape(-1, 3)
    # Half a row more of each kind for all steps alike keeps shares off 0 and 1 and in their order.
    rows = steps[:, 2].sum()
    return steps[:, 0] / steps[:, 2], (steps[:, 1] / steps[:, 2] * rows + 0.5) / (rows + 1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled``, which has ``doc_id``, ``statistics`` and ``good`` (0 or 1).

    A quarter of the documents, chosen by id, is kept for the calibration.
    Without labels every document scores 0.5.
    """
    rows = labelled.filter("good IS NOT NULL").count()
    share = min(1.0, MAX_LABELLED / max(rows, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 32)) / float(1 << 32)
    used = labelled.filter("good IS NOT NULL").filter(draw <= share).withColumn("holds_back", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    numbers = [F.get("statistics", F.lit(k)) for k in range(STATISTICS)]
    moments = used.agg(*[F.avg(x) for x in numbers], *[F.stddev_pop(x) for x in numbers]).first()
    mean = np.array([x or 0.0 for x in moments[:STATISTICS]])
    deviation = np.array([x or 1.0 for x in moments[STATISTICS:]])
    size = FOURIER_FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size + 1))
        for batch in batches:
            features = fourier_features((_matrix(batch.column("statistics")) - mean) / deviation)
            products += features.T @ np.column_stack([features, batch.column("good").to_numpy()])
        yield pa.RecordBatch.from_pydict({"products": [products.tobytes()]})

    fitting = used.filter(~F.col("holds_back")).select("statistics", F.col("good").cast("double").alias("good"))
    partial = fitting.repartition(PARTIAL_SUMS).mapInArrow(sums, "products binary").collect()
    products = sum((np.frombuffer(row["products"]).reshape(size, size + 1) for row in partial), np.zeros((size, size + 1)))
    documents = max(products[-1, size - 1], 1.0)
    weights = np.linalg.solve(products[:, :size] + RIDGE * documents / size * np.eye(size), products[:, size])
    model = QualityModel(mean, deviation, weights, np.zeros(1), np.full(1, 0.5))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.round(model.output(_matrix(batch.column("statistics"))), 3)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("good")], ["output", "good"])

    held_back = used.filter("holds_back").select("statistics", F.col("good").cast("double").alias("good"))
    steps = (
        held_back.mapInArrow(outputs, "output double, good double")
        .groupBy("output")
        .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("total"))
        .orderBy("output")
        .collect()
    )
    if not steps:
        return model
    return QualityModel(mean, deviation, weights, *isotonic(*np.array(steps, float).T))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.scores(_matrix(batch.column("statistics")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) after learning from ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id, held_out, score, predicted``.  Every fifth document by
    the checksum of its id is held out: its label is never learnt.  Null and
    empty texts get the score of an empty text, and rows that repeat an id
    are scored one by one.  Null labels are skipped.
    """
    work = Workspace(docs.sparkSession, "quality")
    statistics = work.save(document_statistics(docs), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("good"))
    model = fit_quality(statistics.filter(~held_out).join(known, "doc_id"))
    return score_quality(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    tables = [spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels")]
    return classify_quality(*tables)
