"""Exact BM25 top-k search with block-max pruning.

Documents are indexed in shards, where similar ones stand next to each other.
For each term that many documents of a shard use, the index stores its
largest count and the shortest length within every block of neighbouring
documents.  These bound what the term adds to any score in the block.  A
query is scored only in blocks whose bound reaches the k-th best score found
so far; all other blocks are skipped.  A few leading shards are searched
first, and the scores found there let the others skip more.

Shards score with the statistics of the whole collection, so merging their
results gives the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.pretokens import gather
from ratelens.llm.shingles import word_hashes
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

TOP_K = 10
# BM25 saturation of repeated terms and weight of document length.
K1 = 1.2
B = 0.75
# A shard is full at so many documents or postings, and so many neighbours form a block.
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 1 << 21
BLOCK_DOCUMENTS = 32
# Terms in at least one of so many documents of a shard have block maxima.
COMMON_SHARE = 16
# One of so many shards is searched first.
LEADING_SHARE = 8
# Terms of the queries answered in one pass over the index, and queries scored together.
PASS_TERMS = 1 << 22
QUERIES_TOGETHER = 512
# Contributions to scores are multiples of this, so that their sums are exact in any order.
GRID = 2.0**-32
# Among documents, the queries are those whose id is divisible by this.
QUERY_EVERY = 100

_ARRAYS = {
    "doc_ids": np.int64,
    "lengths": np.int32,
    "terms": np.uint64,
    "counts": np.int32,
    "documents": np.uint16,
    "frequencies": np.int32,
    "block_frequencies": np.int32,
    "block_lengths": np.int32,
}
_INDEX = ", ".join(f"{name} binary" for name in _ARRAYS) + ", leading boolean"
_FOUND = "query_id long, doc_id long, score double"


def text_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text as word hashes, ascending, and how often each occurs."""
    words = np.sort(word_hashes(text))
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
    return words[first], np.diff(np.append(first, len(words)))


@dataclass(frozen=True)
class Shard:
    """Postings of a shard's documents, ordered by term and document, and the block maxima of common terms.

    ``counts`` says how many postings each term has.  ``block_frequencies``
    and ``block_lengths`` have a row for each common term and a column for
    each block: the largest count of the term there and the least length of
    the documents that use it.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    block_frequencies: np.ndarray
    block_lengths: np.ndarray

    @classmethod
    def of_documents(cls, held: list[tuple[int, np.ndarray, np.ndarray]]) -> Shard:
        """Index documents, each given by its id, terms and their counts."""
        sizes = np.array([len(terms) for _, terms, _ in held])
        lengths = np.array([uses.sum() for _, _, uses in held], np.int32)
        terms, term, counts = np.unique(np.concatenate([x for _, x, _ in held]), return_inverse=True, return_counts=True)
        common = counts * COMMON_SHARE >= len(held)
        # Documents that share their least common term by hash tend to share others.
        hashes = np.where(common, terms * np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1))[term]
        least = np.full(len(held), np.uint64(2**64 - 1))
        if len(term):
            least[sizes > 0] = np.minimum.reduceat(hashes, (np.cumsum(sizes) - sizes)[sizes > 0])
        order = np.lexsort((lengths, least))
        place = np.empty(len(held), np.int64)
        place[order] = np.arange(len(held))
        documents = np.repeat(place, sizes)
        by_term = np.argsort(term * len(held) + documents)
        documents, lengths = documents[by_term], lengths[order]
        frequencies = np.concatenate([uses for _, _, uses in held]).astype(np.int32)[by_term]
        row = (np.cumsum(common) - 1)[term[by_term]]
        used = common[term[by_term]]
        at = (row[used], documents[used] // BLOCK_DOCUMENTS)
        shape = (int(common.sum()), -(-len(held) // BLOCK_DOCUMENTS))
        most, least_length = np.zeros(shape, np.int32), np.full(shape, np.iinfo(np.int32).max, np.int32)
        np.maximum.at(most, at, frequencies[used])
        np.minimum.at(least_length, at, lengths[documents[used]])
        ids = np.array([doc_id for doc_id, _, _ in held], np.int64)[order]
        return cls(ids, lengths, terms, counts, documents, frequencies, most, least_length)

    @classmethod
    def of_row(cls, row: dict[str, bytes]) -> Shard:
        return cls(*(np.frombuffer(row.get(name, b""), kind) for name, kind in _ARRAYS.items()))

    def to_batch(self, leading: bool) -> pa.RecordBatch:
        columns = [pa.array([getattr(self, name).astype(kind).tobytes()], pa.binary()) for name, kind in _ARRAYS.items()]
        return pa.RecordBatch.from_arrays([*columns, pa.array([leading])], [*_ARRAYS, "leading"])

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` the shard has, and their places among its terms."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return held, at[held]


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of ``docs``; ``leading`` marks the shards to search first."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        number, postings = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                terms, uses = text_terms(text.as_py())
                if held and (len(held) == SHARD_DOCUMENTS or postings + len(terms) > SHARD_POSTINGS):
                    yield Shard.of_documents(held).to_batch(number % LEADING_SHARE == 0)
                    held, number, postings = [], number + 1, 0
                held.append((doc_id, terms, uses))
                postings += len(terms)
        if held:
            yield Shard.of_documents(held).to_batch(number % LEADING_SHARE == 0)

    return docs.select("doc_id", "text").mapInArrow(index, _INDEX)


@dataclass(frozen=True)
class Queries:
    """Queries of one pass: ids, and each query's terms as places in a common ascending list."""

    ids: np.ndarray
    vocabulary: np.ndarray
    sizes: np.ndarray
    term_places: np.ndarray

    @classmethod
    def of_terms(cls, ids: list[int], terms: list[np.ndarray]) -> Queries:
        vocabulary, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
        return cls(np.array(ids, np.int64), vocabulary, np.array([len(x) for x in terms], np.int64), places)


class ScoredShard:
    """A shard with what its terms add to BM25 scores.

    ``weights`` are those of the queries' vocabulary.  ``scored_blocks``
    counts pairs of a query and a block that were scored, ``all_blocks`` all
    such pairs.
    """

    def __init__(self, shard: Shard, queries: Queries, weights: np.ndarray, mean_length: float):
        self.shard, self.queries = shard, queries
        self.scored_blocks = self.all_blocks = 0
        held, places = shard.places(queries.vocabulary)
        self.term_of_word = np.full(len(held), -1)
        self.term_of_word[held] = places
        weight = np.zeros(len(shard.terms))
        weight[places] = weights[held]

        def added(weight: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            norm = K1 * (1 - B + B * lengths / mean_length)
            return np.rint(weight * uses * (K1 + 1) / (uses + norm) / GRID) * GRID

        self.documents = shard.documents.astype(np.int64)
        self.scores = added(np.repeat(weight, shard.counts), shard.frequencies, shard.lengths[self.documents])
        common = shard.counts.astype(np.int64) * COMMON_SHARE >= len(shard.doc_ids)
        self.blocks = -(-len(shard.doc_ids) // BLOCK_DOCUMENTS)
        # Only common terms that some query has need a row.
        wanted = common & (weight > 0)
        self.row_of_term = np.where(wanted, np.cumsum(wanted) - 1, -1)
        shape = (int(common.sum()), self.blocks)
        chosen = wanted[common]
        uses, lengths = (x.reshape(shape)[chosen] for x in (shard.block_frequencies, shard.block_lengths))
        self.bounds = added(weight[wanted][:, None], uses, lengths) * (1 + 1e-9)
        postings, sizes = gather(np.arange(len(self.documents)), shard.counts.astype(np.int64), np.flatnonzero(wanted))
        self.common_scores = np.zeros((self.blocks, len(sizes), BLOCK_DOCUMENTS))
        block, column = np.divmod(self.documents[postings], BLOCK_DOCUMENTS)
        self.common_scores[block, np.repeat(np.arange(len(sizes)), sizes), column] = self.scores[postings]

    def search(self, low: int, high: int, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best ``k`` documents of the shard for queries ``low`` to ``high``: query places, document ids, scores.

        Documents that score less than their query's floor may be left out.
        Floors rise to the ``k``-th best score found.
        """
        number, ends = high - low, np.cumsum(self.queries.sizes)
        start = ends[low] - self.queries.sizes[low]
        query = np.repeat(np.arange(number), self.queries.sizes[low:high])
        term = self.term_of_word[self.queries.term_places[start : ends[high - 1]]]
        query, term = query[term >= 0], term[term >= 0]
        row = self.row_of_term[term]
        uses = np.zeros((number, len(self.bounds)))
        uses[query[row >= 0], row[row >= 0]] = 1
        # Rare terms have few postings, which are all added up; common terms are bounded by block first.
        counts = self.shard.counts.astype(np.int64)
        postings, sizes = gather(np.arange(len(self.documents)), counts, term[row < 0])
        width = self.blocks * BLOCK_DOCUMENTS
        cell = np.repeat(query[row < 0], sizes) * width + self.documents[postings]
        totals = np.bincount(cell, self.scores[postings], number * width).astype(np.float64, copy=False)
        totals = totals.reshape(number, self.blocks, BLOCK_DOCUMENTS)
        bounds = totals.max(axis=2) + uses @ self.bounds
        first = min(self.blocks, max(2, self.blocks // 32))
        promising = bounds >= np.partition(bounds, -first, axis=1)[:, [-first]]
        scored = np.zeros(bounds.shape, bool)
        for step in (promising, ~promising):
            open_blocks = step & (bounds > 0) & (bounds >= floors[low:high, None])
            for block in np.flatnonzero(open_blocks.any(axis=0)):
                rows = np.flatnonzero(open_blocks[:, block])
                totals[rows, block] += uses[rows] @ self.common_scores[block]
            scored |= open_blocks
            found = np.where(scored[:, :, None], totals, 0).reshape(number, width)
            many = np.flatnonzero(np.count_nonzero(found >= np.maximum(floors[low:high, None], GRID), axis=1) > k)
            if len(many):
                floors[low + many] = np.partition(found[many], -k, axis=1)[:, -k]
        self.scored_blocks += np.count_nonzero(scored)
        self.all_blocks += scored.size
        query, at = np.nonzero(found >= np.maximum(floors[low:high, None], GRID))
        doc_ids, score = self.shard.doc_ids[at], found[query, at]
        order = np.lexsort((doc_ids, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        order = order[rank < k]
        return query[order] + low, doc_ids[order], score[order]


def _query_passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries in passes of about ``PASS_TERMS`` terms, so that each holds a bounded number."""
    terms = queries.agg(F.sum(F.length("terms") / 8 + 1)).first()[0] or 0
    passes = int(-(-terms // PASS_TERMS))
    for number in range(passes):
        rows = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).collect()
        if rows:
            yield Queries.of_terms([row["query_id"] for row in rows], [np.frombuffer(row["terms"], np.uint64) for row in rows])


def _query_terms(queries: DataFrame) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [text_terms(text.as_py())[0].tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(terms, pa.binary())], ["query_id", "terms"])

    return queries.mapInArrow(describe, "query_id long, terms binary")


def _document_counts(index: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents of the whole index each term of a pass occurs."""
    vocabulary = index.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.of_row(row)
                held, places = shard.places(vocabulary.value)
                total[held] += shard.counts[places]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "documents"])

    counted = index.select("terms", "counts").mapInArrow(count, "term long, documents long")
    found = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    total = np.zeros(len(queries.vocabulary), np.int64)
    total[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return total


def search(docs: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best documents for every query by BM25, exactly.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``; a query's terms are the distinct words of its whole text.
    Returns ``query_id, rank, doc_id, score``.  What a term adds to a score
    is rounded to a multiple of ``GRID``, so equal texts have equal scores;
    equal scores rank by document id.  Documents without a term of the query
    never match, so a query may have fewer than ``k`` results or none; null
    and empty texts have none.  Very long texts are indexed whole, in shards
    of fewer documents.  Rows without an id are left out, and repeated ids
    are ranked one by one.
    """
    work = Workspace(docs.sparkSession, "search")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = work.save(build_index(texts.filter("doc_id IS NOT NULL AND text IS NOT NULL")), "index")
    asked = queries.select(F.col("query_id").cast("long").alias("query_id"), F.col("text").cast("string").alias("text"))
    asked = work.save(_query_terms(asked.filter("query_id IS NOT NULL AND text IS NOT NULL")), "queries")
    sizes = _collection_size(index)
    results = Workspace(docs.sparkSession, "search-results")
    merged = docs.sparkSession.createDataFrame([], _FOUND)
    for number, block in enumerate(_query_passes(asked)):
        uses = _document_counts(index, block)
        weights = np.log1p((sizes[0] - uses + 0.5) / (uses + 0.5))
        floors = np.zeros(len(block.ids))
        leading = results.save(_search_shards(index.filter("leading"), block, weights, sizes[1], k, floors), f"leading-{number}")
        reached = _best(leading, k).filter(F.col("rank") == k).select("query_id", "score").toArrow()
        # A query id that occurs twice has the results of both, so its k-th best says nothing about one.
        ids, place, repeats = np.unique(block.ids, return_inverse=True, return_counts=True)
        known = np.zeros(len(ids))
        known[np.searchsorted(ids, reached.column("query_id").to_numpy())] = reached.column("score").to_numpy()
        floors = np.where(repeats == 1, known, 0)[place]
        others = _search_shards(index.filter("NOT leading"), block, weights, sizes[1], k, floors)
        merged = merged.unionByName(leading).unionByName(results.save(others, f"others-{number}"))
    work.drop_all()
    return _best(merged, k).select("query_id", "rank", "doc_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _collection_size(index: DataFrame) -> tuple[int, float]:
    """Number of documents, and their mean length in words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(row, np.int32) for row in batch.column("lengths").to_pylist()]
            sums = [[len(x) for x in lengths], [int(x.sum()) for x in lengths]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in sums], ["documents", "words"])

    total = index.select("lengths").mapInArrow(measure, "documents long, words long").agg(F.sum("documents"), F.sum("words"))
    documents, words = total.first()
    return documents or 0, max(1.0, (words or 0) / max(documents or 0, 1))


def _search_shards(
    index: DataFrame, queries: Queries, weights: np.ndarray, mean_length: float, k: int, floors: np.ndarray
) -> DataFrame:
    """Best ``k`` documents of each shard for every query, without those below the query's floor."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, term_weights, known = shared.value
        reached = known.copy()
        for batch in batches:
            for row in batch.to_pylist():
                scored = ScoredShard(Shard.of_row(row), asked, term_weights, mean_length)
                for low in range(0, len(asked.ids), QUERIES_TOGETHER):
                    query, doc_ids, scores = scored.search(low, min(low + QUERIES_TOGETHER, len(asked.ids)), k, reached)
                    columns = [pa.array(x) for x in (asked.ids[query], doc_ids, scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])

    return index.drop("leading").mapInArrow(run, _FOUND)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth document by id, the documents that its text finds best."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    queries = docs.filter(F.col("doc_id") % QUERY_EVERY == 0).withColumnRenamed("doc_id", "query_id")
    return search(docs, queries)
