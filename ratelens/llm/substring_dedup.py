"""Removal of passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the last 16 bytes cuts every text into short chunks
of a few words.  Cuts depend on nearby content only, so a passage is cut
alike wherever it stands, whatever was inserted before it.  Chunks are
compared by digest: the first occurrence of each stays, and a later run of
repeated chunks goes when it is long enough to be a passage rather than a
common phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratelens.llm.hot_keys import join_key_facts
from ratelens.llm.shingles import mix, powers
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

# One word start in about so many begins a new chunk.
WORDS_PER_CHUNK = 5
# Runs of repeated chunks shorter than this stay: about 16 words.
MIN_BYTES = 100
# Without white space for so many bytes, any character may begin a chunk.
LONG_WORD = 32

# A chunk's span holds its start offset in the upper and its end in the lower 32 bits.
# ``text_key`` tells texts of the same id apart, and ``again`` marks a chunk that
# stands earlier in the same text.
_CHUNKS = "doc_id long, text_key long, span long, digest long, again boolean"
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
_BYTE_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))
# Digests are computed over groups of chunks of about this many bytes.
_STRETCH = 1 << 16


def chunk_starts(codes: np.ndarray) -> np.ndarray:
    """Offsets at which the chunks of a UTF-8 text begin; ``codes`` holds its bytes."""
    if not len(codes):
        return np.zeros(0, np.int64)
    rolling = _GEAR[codes]
    for shift in (1, 2, 4, 8):
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint16(shift))
    space = _SPACE[codes]
    after_space = np.append(False, space[:-1])
    places = np.arange(len(codes))
    in_long_word = places - np.maximum.accumulate(np.where(space, places, 0)) > LONG_WORD
    before = np.append(np.uint16(0xFFFF), rolling[:-1])
    word_cut = after_space & ~space & (before < 0x10000 // WORDS_PER_CHUNK)
    character_cut = in_long_word & (codes & 0xC0 != 0x80) & (before < 0x10000 // LONG_WORD)
    starts = np.flatnonzero(word_cut | character_cut)
    return starts if len(starts) and starts[0] == 0 else np.append(0, starts)


def chunk_digests(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk's bytes, the same wherever the chunk stands."""
    edges = np.append(starts, len(codes))
    digests, low = np.zeros(len(starts), np.uint64), 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + _STRETCH, "right")) - 1)
        part = codes[edges[low] : edges[high]]
        up, down = powers(1 << max(16, len(part).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[part] * up[: len(part)]))
        places = edges[low : high + 1] - edges[low]
        digests[low:high] = (sums[places[1:]] - sums[places[:-1]]) * down[places[:-1]]
        low = high
    return mix(digests + np.diff(edges).astype(np.uint64))


def _repeats_within(digests: np.ndarray) -> np.ndarray:
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    return again


def _chunks(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                raw = text.as_py()
                codes = np.frombuffer(raw, np.uint8)
                begin = chunk_starts(codes)
                digests = chunk_digests(codes, begin)
                columns.append(
                    (
                        np.full(len(begin), doc_id, np.int64),
                        np.full(len(begin), zlib.crc32(raw), np.int64),
                        (begin << 32) | np.append(begin[1:], len(codes)),
                        digests.view(np.int64),
                        _repeats_within(digests),
                    )
                )
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts)) for parts in zip(*columns)],
                    ["doc_id", "text_key", "span", "digest", "again"],
                )

    return docs.filter("doc_id IS NOT NULL AND text <> ''").mapInArrow(cut, _CHUNKS)


def repeated_spans(docs: DataFrame, work: Workspace, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, text_key, spans)`` of texts with passages that occurred before.

    ``docs`` has ``doc_id`` and ``text``; ``text_key`` is the text's CRC-32.
    Spans are ``(start, end)`` byte offsets in the UTF-8 text, in order.  The
    first occurrence is that with the smallest document id, then offset.
    """
    chunks = _chunks(docs)
    uses = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("uses"), F.min("doc_id").alias("first_id"))
    repeated = work.save(uses.filter("uses > 1"), "repeated-chunks")
    later = (
        join_key_facts(chunks, repeated, "digest", "uses", spread_by="doc_id")
        .filter("again OR doc_id > first_id")
        .select(
            "doc_id",
            "text_key",
            F.shiftright("span", 32).cast("int").alias("start"),
            F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("end"),
        )
    )
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("opens", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int")).withColumn(
        "run", F.sum("opens").over(in_text)
    )
    return (
        runs.groupBy("doc_id", "text_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@F.arrow_udf(StringType())
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given byte spans; texts without spans stay as they are."""
    kept = []
    for value, cuts in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        if value is not None and cuts:
            edges = [0, *(edge for cut in cuts for edge in (cut["start"], cut["end"])), len(value)]
            value = b"".join(value[edges[k] : edges[k + 1]] for k in range(0, len(edges), 2))
        kept.append(value)
    return pa.array(kept, pa.binary()).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, spans_column: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut out of ``text``.

    All rows and other columns stay.  ``spans_column`` names a column to add
    with the byte offsets of what was cut, null where nothing was.

    Null and empty texts and rows without ``doc_id`` are left alone.  Rows
    that repeat an id and its text are cut alike; different texts of one id
    are not compared with each other.  A passage that repeats within one
    document is also kept once.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = work.save(repeated_spans(texts, work, min_bytes), "spans")
    work.drop("repeated-chunks")
    text_key = F.crc32(docs["text"].cast("string").cast("binary")).alias("text_key")
    rows = docs.select("doc_id", text_key, F.struct(*[docs[name] for name in docs.columns]).alias("row"))
    # The spans grow with the documents, so they are merged, never broadcast.
    joined = rows.join(spans.hint("merge"), ["doc_id", "text_key"], "left")
    columns = [
        without_spans(F.col("row.text").cast("string"), "spans").alias("text") if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns
    ]
    return joined.select(*columns, *([F.col("spans").alias(spans_column)] if spans_column else []))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its text without passages that earlier documents hold, and what was removed."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    removed = F.expr("aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)")
    found = remove_repeated_passages(docs, spans_column="removed_spans")
    return found.withColumn("removed_bytes", F.coalesce(removed, F.lit(0).cast("long")))
