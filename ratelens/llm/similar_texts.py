"""Documents with similar spot signatures, found by a join on rare signatures.

Sets that are alike are of similar length and share a signature among their
rarest ones.  Sets are dealt into ranges of lengths, each wide enough that a
similar set is in the same range or the next, and joined there on the few
rarest signatures of each.  Only pairs that meet are compared in full, so no
similar pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.fingerprints import spot_signatures
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

AT_LEAST = 0.8
# Signatures are counted in this many buckets, which the driver can hold.
COUNTERS = 1 << 20


def signature_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, signatures`` of every document that has an id and signatures."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spot_signatures(text or "").view(np.int32) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "signatures"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.filter("doc_id IS NOT NULL").mapInArrow(sign, "doc_id long, signatures array<int>").filter(F.size("signatures") > 0)


def _rare_signatures(sets: DataFrame, at_least: float) -> DataFrame:
    """Per set, the rarest signatures, one of which each similar set shares.

    A similar set lacks at most a share of ``1 - at_least`` of the signatures,
    so one more than that is enough.  Any order that is the same for all sets
    finds all pairs; the rarer the first signatures are, the fewer others meet.
    """
    bucket = F.explode(F.transform("signatures", lambda signature: F.pmod(signature, F.lit(COUNTERS)))).alias("bucket")
    counts = np.zeros(COUNTERS, np.int64)
    for row in sets.select(bucket).groupBy("bucket").count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for signatures in batch.column("signatures"):
                values = signatures.values.to_numpy()
                order = np.lexsort((values, shared.value[values % COUNTERS]))
                chosen.append(values[order[: len(values) - _needed(len(values), at_least) + 1]])
            sizes = pa.array([len(signatures) for signatures in batch.column("signatures")], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("class_id"), sizes, pa.array(chosen, pa.list_(pa.int32()))], ["class_id", "size", "rare"])

    return sets.select("class_id", "signatures").mapInArrow(choose, "class_id long, size int, rare array<int>")


def _needed(size: int, at_least: float) -> int:
    """The fewest signatures that a similar set shares with one of ``size``; a little less than exact for rounding."""
    return max(1, math.ceil(size * at_least - 1e-9))


def length_range(size: Column, at_least: float) -> Column:
    """Number of the length range of a set; a similar longer set is in the same range or the next."""
    return F.floor(F.log(size.cast("double")) / -math.log(at_least) + 1e-9).cast("int") if at_least < 1 else size


def similar_classes(sets: DataFrame, at_least: float = AT_LEAST) -> DataFrame:
    """Every pair of classes whose signature sets have a Jaccard similarity of ``at_least`` or more.

    ``sets`` is a written table of distinct sets, ``class_id, signatures``.
    Returns ``class_id, other_id, likeness``, each pair once.
    """
    rare = _rare_signatures(sets, at_least).withColumn("lengths", length_range(F.col("size"), at_least))
    place = F.explode("rare").alias("signature")
    long = rare.select("lengths", place, F.col("class_id").alias("other_id"), F.col("size").alias("other_size"))
    short = rare.select(F.explode(F.array("lengths", F.col("lengths") + 1)).alias("lengths"), "rare", "class_id", "size")
    short = short.select("lengths", place, "class_id", "size")
    in_order = (F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("class_id") < F.col("other_id")))
    close = F.col("size") >= F.col("other_size") * F.lit(at_least - 1e-9)
    met = short.join(long, ["lengths", "signature"]).filter(in_order & close).select("class_id", "other_id").distinct()
    other = sets.select(F.col("class_id").alias("other_id"), F.col("signatures").alias("others"))
    common = F.size(F.array_intersect("signatures", "others"))
    likeness = common / (F.size("signatures") + F.size("others") - common)
    pairs = met.join(sets, "class_id").join(other, "other_id")
    return pairs.select("class_id", "other_id", likeness.alias("likeness")).filter(F.col("likeness") >= at_least)


def similar_texts(docs: DataFrame, at_least: float = AT_LEAST) -> DataFrame:
    """Each document's class of equal signature sets, and how many other classes are similar to it.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id, class_id,
    similar_classes``, one row per document; a class is named after its
    smallest id.  Documents without an id or without words are left out.  Rows
    may repeat an id with its text, but an id must not name two texts.
    """
    work = Workspace(docs.sparkSession, "similar-texts")
    signed = work.save(signature_sets(docs).withColumn("digest", F.sha2(F.array_join("signatures", ","), 256)), "signed")
    # Only ids and digests are grouped, however many copies a text has.
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    named = work.save(signed.select("doc_id", "digest").join(classes, "digest").drop("digest"), "named")
    first = named.filter("doc_id = class_id").select("doc_id").distinct()
    sets = signed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("class_id"), "signatures")
    links = similar_classes(work.save(sets, "sets"), at_least)
    ends = links.select(F.explode(F.array("class_id", "other_id")).alias("class_id"))
    counted = ends.groupBy("class_id").agg(F.count(F.lit(1)).alias("similar_classes"))
    return named.join(counted, "class_id", "left").select("doc_id", "class_id", F.coalesce("similar_classes", F.lit(0)).alias("similar_classes"))


def similar_documents_by_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of equal fingerprints and its number of similar classes."""
    return similar_texts(spark.read.parquet(table_path(source_dir, "documents")))
