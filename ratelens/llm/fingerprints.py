"""Document fingerprints from spot signatures.

A signature is a common word, the anchor, with the chain of content words
that follows it.  Common words are spread evenly over running text but rare
in navigation, lists and tables, so a document's set of signatures follows
its prose.  Sets are compared by Jaccard similarity; sets whose lengths alone
rule out the asked similarity are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.shingles import mix, word_hashes
from ratelens.sources.tables import table_path

# Common words of English, German, French and Spanish that start a signature.
ANCHORS = (
    "the a an of and to in is was be that it for on with as at by this are from or which "
    "der die das und den dem ein eine ist in zu mit von nicht auf für im des sich als "
    "le la les de des un une et en est du que qui dans pour par sur au pas "
    "el los las y del al se por con su para una es lo como"
)
# Content words in a chain, and how far apart they stand among the content words.
CHAIN_WORDS = 2
SPOT_DISTANCE = 1
# Further than this many words from the last anchor, every content word is a
# spot too, so that lists and tables without common words keep a fingerprint.
ANCHOR_REACH = 16

_ANCHOR_HASHES = np.unique(word_hashes(ANCHORS.encode()))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Digits, signs and punctuation of ASCII part words like white space.
_SIGNS = bytes(code if code >= 128 or chr(code).isalpha() else 0x20 for code in range(256))


def spot_signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text.

    A text with words but without a complete chain has each word as a
    signature.  Where a text has no letters, its digits and signs make up the
    words; only white space has no signature.
    """
    data = text.encode()
    words = word_hashes(data.translate(_SIGNS))
    if not len(words):
        words = word_hashes(data)
    anchors = np.isin(words, _ANCHOR_HASHES)
    content = np.flatnonzero(~anchors)
    places = np.arange(len(words))
    last_anchor = np.maximum.accumulate(np.where(anchors, places, -1)) if len(words) else places
    spots = np.flatnonzero(anchors | (places - last_anchor > ANCHOR_REACH))
    first = np.searchsorted(content, spots, "right")
    whole = first + (CHAIN_WORDS - 1) * SPOT_DISTANCE < len(content)
    spots, first = spots[whole], first[whole]
    signatures = words[spots]
    for k in range(CHAIN_WORDS):
        signatures = signatures * _MULTIPLIER + words[content[first + k * SPOT_DISTANCE]]
    found = np.sort((mix(signatures if len(signatures) else words) >> np.uint64(32)).astype(np.uint32))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def likeness(one: np.ndarray, other: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where it is below ``at_least``.

    The shorter set's length over the longer one's bounds the similarity, so
    sets of too different lengths are not compared.  Two empty sets are alike.
    """
    short, long = sorted((len(one), len(other)))
    if long == 0:
        return 1.0
    if short < at_least * long or short == 0:
        return 0.0
    common = int(np.isin(one, other, assume_unique=True).sum())
    found = common / (short + long - common)
    return found if found >= at_least else 0.0


def as_text(signatures: np.ndarray) -> str:
    """A signature set as a string, eight hexadecimal digits for each signature."""
    return signatures.astype(">u4").tobytes().hex()


def _with_next_in_reach(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents to ranges of ids, and give each range the first document after it as a guest.

    Returns ``home, guest, doc_id, text``.  The last range's guest is the
    first document of all.  Only ids are sampled for the bounds.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("_id"))
    inner = sorted(set(ids.approxQuantile("_id", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges))))
    splits = [float("-inf"), *(inner or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="_id", outputCol="home").transform(
        docs.withColumn("_id", F.col("doc_id").cast("double"))
    )
    firsts = dealt.groupBy("home").agg(F.min("doc_id").alias("first_id")).orderBy("home").collect()
    hosts = [(row["home"], row["first_id"], firsts[k - 1]["home"]) for k, row in enumerate(firsts)]
    visits = docs.sparkSession.createDataFrame(hosts, "home double, first_id long, visited double")
    own = F.struct(F.col("home"), F.lit(False).alias("guest"))
    away = F.struct(F.col("visited").alias("home"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id") == F.col("first_id"), F.array(own, away)).otherwise(F.array(own))
    # One row for each range, so the table is small whatever the number of documents.
    return dealt.join(F.broadcast(visits), "home").select(F.explode(places).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    ``docs`` has ``doc_id`` and ``text``.  The edited copy keeps the first
    half of the text and ends with as much of the beginning of the next
    document by id, or all of it where that is shorter; the first document
    follows the last.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per document.

    Null texts count as empty.  Rows without an id have no place in the order
    and are left out; rows that repeat an id follow each other by text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            rows = []
            for home, guest, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                current = (home, guest, doc_id, text, spot_signatures(text))
                if previous is not None and previous[0] == home and not previous[1]:
                    rows.append(_compared(*previous[2:], *current[3:]))
                previous = current
            yield pa.RecordBatch.from_pylist(rows, _COMPARED)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).filter("doc_id IS NOT NULL")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    placed = _with_next_in_reach(texts, ranges).repartition("home")
    return placed.sortWithinPartitions("home", "guest", "doc_id", "text").mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compared(doc_id: int, text: str, signatures: np.ndarray, next_text: str, next_signatures: np.ndarray) -> dict:
    replaced = len(text) // 2
    edited = text[: len(text) - replaced] + next_text[:replaced]
    edited_signatures = spot_signatures(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": as_text(signatures),
        "edited_fingerprint": as_text(edited_signatures),
        "near_edited": likeness(signatures, edited_signatures),
        "near_next": likeness(signatures, next_signatures),
    }


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document."""
    return compare_with_edits(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
