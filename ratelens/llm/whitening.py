"""Whitening of embeddings: uncorrelated components of variance one, largest spread first.

The covariance is summed over all vectors in their tasks, each centred before
it is multiplied, and only sums of the size of one vector or one matrix leave
a task.  The leading components are found on the driver from that one matrix
and sent to the tasks that project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.eigen import leading_eigenvectors

COMPONENTS = 32
# A direction with a smaller share of the largest variance is rounding error.
LEAST_SHARE = 1e-10


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & finite)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), size)


def _summed(vectors: DataFrame, sums: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Add up the matrices that ``sums`` gives for the batches of ``vectors``.

    Each task sends the rows of one matrix, which are added up where their row
    numbers meet.
    """

    def add(total: np.ndarray | None, more: np.ndarray) -> np.ndarray:
        return more if total is None else total + more

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = add(total, sums(batch.column(0)))
        if total is not None:
            rows = [{"row": row, "numbers": numbers.tobytes()} for row, numbers in enumerate(total)]
            yield pa.RecordBatch.from_pylist(rows, layout)

    def per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["row"]] = add(totals.get(row["row"]), np.frombuffer(row["numbers"]))
        yield pa.RecordBatch.from_pylist([{"row": k, "numbers": total.tobytes()} for k, total in totals.items()], layout)

    layout = pa.schema([("row", pa.int32()), ("numbers", pa.binary())])
    partial = vectors.select("embedding").mapInArrow(per_task, "row int, numbers binary")
    found = partial.repartition("row").mapInArrow(per_row, "row int, numbers binary").collect()
    return np.array([np.frombuffer(row["numbers"]) for row in sorted(found, key=lambda row: row["row"])])


def covariance(vectors: DataFrame, count: int, about: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance (divisor ``count``) of all vectors, and how far their mean is from ``about``.

    Vectors are centred at ``about``, which should be close to their mean;
    what is left of the mean is taken off at the end.
    """
    size = len(about)

    def sums(column: pa.Array) -> np.ndarray:
        centred = _matrix(column, size) - about
        return np.vstack([centred.T @ centred, centred.sum(axis=0)])

    *products, rest = _summed(vectors, sums)
    rest = rest / count
    return np.array(products) / count - np.outer(rest, rest), rest


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.

    ``sums`` are those of each dimension over the ``count`` vectors of the fit,
    exact for whole numbers while they stay below 2**53.  ``explained`` is each
    component's share of the total variance.
    """

    count: int
    sums: np.ndarray
    mean_rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @property
    def size(self) -> int:
        return len(self.sums)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from every usable vector of ``vectors``, which has ``embedding``.

    Vectors must have one length; where they have several, the most frequent
    one counts (of equally frequent ones the longest) and the others stay out.
    Directions without spread give no component, so there may be fewer than
    ``components``, and none for empty input or copies of one vector.
    """
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("embedding").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size, count = (most["size"], most["count"]) if most else (0, 0)
    if not size:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    same = usable.filter(F.size("embedding") == size)
    sums = _summed(same, lambda column: _matrix(column, size).sum(axis=0)[None])[0]
    spread, rest = covariance(same, count, sums / count)
    values, vectors_found = leading_eigenvectors(spread, components)
    kept = values > LEAST_SHARE * max(values[0], 0)
    total = np.trace(spread)
    return Whitening(count, sums, rest, vectors_found[:, kept] / np.sqrt(values[kept]), values[kept] / (total or 1))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Replace ``embedding`` by its whitened components; other columns stay as they are.

    Rows without a usable vector of the fitted length are left out; repeated
    rows stay.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    place = vectors.columns.index("embedding")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            centred = _matrix(batch.column(place), model.size) - model.sums / model.count - model.mean_rest
            found = centred @ model.directions
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            columns = list(batch.columns)
            columns[place] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    same = usable_vectors(vectors).filter((F.size("embedding") == fitted.size) & F.lit(fitted.count > 0))
    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema} | {"embedding": "array<double>"}
    return same.mapInArrow(project, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the vectors whitened by their own fit and the identity."""
    components = fitted.directions.shape[1]
    if not components:
        return 0.0
    spread, _ = covariance(whitened, fitted.count, np.zeros(components))
    return float(np.abs(spread - np.eye(components)).max())
