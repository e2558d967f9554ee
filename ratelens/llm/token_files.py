"""Token ids in binary files, packed to the fewest bits the vocabulary needs.

File layout, all numbers little-endian:

- ``TOKENS01``, 8 bytes;
- blocks of ``BLOCK_IDS`` ids, each id in the same number of bits, lowest bit
  first; the last block may be shorter;
- per document, its id and the offset of its first token id in the file (two
  arrays of signed 64-bit integers);
- per block, its byte offset in the file (signed 64-bit integers);
- six signed 64-bit integers: bits per id, ids per block, number of ids, of
  documents and of blocks, and the byte offset of the document ids.

Ids are read by blocks: a block's offset and width give any id's place, and a
block unpacks with a few numpy operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.files import new_file, open_file, spread
from ratelens.llm.pretokens import as_binary, gather, in_parts, per_text, split_words
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"TOKENS01"
# Ids in a block; a multiple of 8, so that blocks end on whole bytes.
BLOCK_IDS = 1 << 16
# Bytes of text encoded at a time.
PART_BYTES = 3 << 20
# Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 1_500_000


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits; eight ids fill ``bits`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        shifted = groups[:, k] << np.uint64(shift)
        for byte in range(first, -(-(k + 1) * bits // 8)):
            packed[:, byte] |= (shifted >> np.uint64(8 * (byte - first))).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.zeros((len(packed), 8), np.uint32)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for byte in range(first, -(-(k + 1) * bits // 8)):
            value |= packed[:, byte].astype(np.uint64) << np.uint64(8 * (byte - first))
        groups[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return groups.ravel()[:count]


class TokenFileWriter:
    """Writes the documents of one file in the order given, holding one block at a time."""

    def __init__(self, sink, vocabulary_size: int):
        self.sink, self.bits = sink, max(1, (vocabulary_size - 1).bit_length())
        self.sink.write(MAGIC)
        self.position, self.total = len(MAGIC), 0
        self.pending: list[np.ndarray] = []
        self.held = 0
        self.doc_ids: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.blocks: list[int] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents; ``sizes`` says how many of ``ids`` belong to each."""
        self.doc_ids.append(doc_ids)
        self.starts.append(self.total + np.cumsum(sizes) - sizes)
        self.total += len(ids)
        self.pending.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            self._write_blocks(self.held - self.held % BLOCK_IDS)

    def _write_blocks(self, count: int) -> None:
        held = np.concatenate(self.pending) if self.pending else np.zeros(0, np.uint32)
        for low in range(0, count, BLOCK_IDS):
            data = pack_ids(held[low : min(low + BLOCK_IDS, count)], self.bits)
            self.blocks.append(self.position)
            self.sink.write(data)
            self.position += len(data)
        self.pending, self.held = [held[count:]], len(held) - count

    def close(self) -> None:
        self._write_blocks(self.held)
        doc_ids = np.concatenate(self.doc_ids) if self.doc_ids else np.zeros(0, np.int64)
        starts = np.concatenate(self.starts) if self.starts else np.zeros(0, np.int64)
        footer = [self.bits, BLOCK_IDS, self.total, len(doc_ids), len(self.blocks), self.position]
        for numbers in (doc_ids, starts, self.blocks, footer):
            self.sink.write(np.asarray(numbers, "<i8").tobytes())
        self.sink.close()


class TokenFile:
    """Random access to the documents of a token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.bits, self.block_ids, self.total, docs, blocks, at = self._numbers(size - 48, 6).tolist()
        self.doc_ids = self._numbers(at, docs)
        self.starts = np.append(self._numbers(at + 8 * docs, docs), self.total)
        self.blocks = np.append(self._numbers(at + 16 * docs, blocks), at)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.source.seek(at)
        return np.frombuffer(self.source.read(8 * count), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Token ids ``start`` to ``end`` of the file, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids + 1
        self.source.seek(int(self.blocks[first]))
        data = self.source.read(int(self.blocks[last] - self.blocks[first]))
        held = unpack_ids(data, self.bits, min(last * self.block_ids, self.total) - first * self.block_ids)
        return held[start - first * self.block_ids : end - first * self.block_ids]

    def documents(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the documents ``low`` to ``high`` by place in the file, and how many each has."""
        return self.ids(int(self.starts[low]), int(self.starts[high])), np.diff(self.starts[low : high + 1])


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word once for as long as it is remembered."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with ``end_id`` after each, and how many each text has."""
        words = split_words(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [word for word in words.vocabulary if word not in self.known]
        for low in range(0, len(new), 20_000):
            part = new[low : low + 20_000]
            found = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            self.known.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(part, found))
        runs = [self.known[word] for word in words.vocabulary]
        counts = np.fromiter((len(run) // 4 for run in runs), np.int64, len(runs))
        ids, given = gather(np.frombuffer(b"".join(runs), "<u4"), counts, words.codes)
        sizes = per_text(words.words_per_text, given)
        return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


_encoders: dict[int, WordEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``, in ascending id order.

    ``folder`` is a path or URI that all executors reach.  Every file holds a
    range of document ids.  Returns the list of files, ``path, first_doc_id,
    documents, tokens``, lazily: running it writes the files.  A task that
    runs again writes a file of its own, and only listed files count.

    Null and empty texts hold just ``end_id``.  Rows without an id are left
    out, since a file's order needs it; repeated ids are written as often as
    they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = lines.read()
    key, shared = hash(definition), docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        encoder, writer, first = _encoders[key], None, None
        for part in in_parts(batches, PART_BYTES):
            if writer is None:
                sink, path = new_file(folder, ".tokens")
                writer = TokenFileWriter(sink, encoder.tokenizer.get_vocab_size())
                first = part.column("doc_id")[0].as_py()
            writer.add(part.column("doc_id").to_numpy(), *encoder.encode(part.column("text"), end_id))
        if writer is not None:
            writer.close()
            row = [path, first, sum(map(len, writer.doc_ids)), writer.total]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["path", "first_doc_id", "documents", "tokens"])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return ordered.mapInArrow(write, "path string, first_doc_id long, documents long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed token files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` holds unsigned 32-bit little-endian integers.
    """
    before = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist()):
                with open_file(path) as source:
                    held, low = TokenFile(source), 0
                    while low < len(held.doc_ids):
                        high = int(np.searchsorted(held.starts, held.starts[low] + 16 * BLOCK_IDS, "right")) - 1
                        high = min(max(high, low + 1), len(held.doc_ids))
                        columns = [held.doc_ids[low:high], held.starts[low:high] + offset]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, columns), as_binary(*held.documents(low, high))], ["doc_id", "start", "ids"]
                        )
                        low = high

    return spread(placed).mapInArrow(read, "doc_id long, start long, ids binary")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files, read them back and sum up what each document holds."""
    work = Workspace(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    files = work.save(write_token_files(docs, tokenizer_file, f"{work.root}/files"), "list")
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
