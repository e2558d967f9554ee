"""Byte-level BPE encoding and decoding by way of a global table of distinct words.

Texts are split into words and each word's positions are kept as codes.  The
distinct words of all texts are shuffled, so that each is encoded once; its
ids are joined back and put at the word's positions.  Decoding joins ids with
the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ratelens.llm.files import new_file, open_file
from ratelens.llm.pretokens import as_binary, gather, in_parts, per_text, split_words
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of about this many bytes share one list of distinct words.
BLOCK_BYTES = 24 << 20
# Bytes of text that are put together at a time.
PART_BYTES = 3 << 20

# Texts of a block as word numbers, in a file of their own until the ids are there.
_TEXTS = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary())])
# A share of a block's distinct words: how many, their numbers in the block, their lengths and their bytes.
_WORDS = "block string, share int, size int, numbers binary, lengths binary, words binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; its size is that of the vocabulary."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(values: np.ndarray) -> bytes:
    """Small 32-bit numbers, stored byte plane by byte plane and compressed."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, count: int) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _to_blocks(docs: DataFrame, shares: int, folder: str) -> DataFrame:
    """Split texts into words, with one list of distinct words for each block of texts.

    The texts themselves stay behind as word numbers in the file that names
    the block.  Every list is dealt over ``shares`` rows by a hash of the
    word, so equal words of all blocks have the same share.
    """

    def dealt(block: str, book: dict[bytes, int]) -> pa.RecordBatch:
        lists: dict[int, list[bytes]] = {} if book else {0: []}
        for word in book:
            lists.setdefault(zlib.crc32(word) % shares, []).append(word)
        rows = [
            {
                "block": block,
                "share": share,
                "size": len(words),
                "numbers": _packed(np.diff([book[word] for word in words], prepend=0)),
                "lengths": _packed(np.array([len(word) for word in words])),
                "words": pa.compress(b"".join(words), codec="zstd", asbytes=True),
            }
            for share, words in lists.items()
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("block", pa.string()), ("share", pa.int32()), ("size", pa.int32())]
        + [(name, pa.binary()) for name in ("numbers", "lengths", "words")]
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink = None
        for part in in_parts(batches, PART_BYTES):
            if sink is None:
                sink, block = new_file(folder, ".texts")
                texts, held, book = pa.ipc.new_stream(sink, _TEXTS), 0, {}
            found = split_words(part.column("text"))
            numbers = np.fromiter((book.setdefault(word, len(book)) for word in found.vocabulary), np.uint32)
            codes = _packed(numbers[found.codes])
            row = {"doc_ids": part.column("doc_id").to_pylist(), "sizes": found.words_per_text, "codes": codes}
            texts.write_batch(pa.RecordBatch.from_pylist([row], _TEXTS))
            held += part.column("text").nbytes
            if held >= BLOCK_BYTES:
                texts.close()
                sink.close()
                yield dealt(block, book)
                sink = None
        if sink is not None:
            texts.close()
            sink.close()
            yield dealt(block, book)

    return docs.select("doc_id", "text").mapInArrow(split, _WORDS)


def _encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each distinct word of a share once and return its ids to every block that has it."""
    table = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={})
        share, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["share"] != share:
                    share, known = row["share"], {}
                lengths = _unpacked(row["lengths"], row["size"]).astype(np.int64)
                joined = pa.decompress(row["words"], decompressed_size=int(lengths.sum()), codec="zstd", asbytes=True)
                ids = []
                for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
                    word = joined[end - length : end]
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(known[word])
                counts = _packed(np.array([len(run) // 4 for run in ids]))
                columns = [row["block"], row["size"], row["numbers"], counts, _packed(np.frombuffer(b"".join(ids), "<u4"))]
                names = ["block", "size", "numbers", "counts", "ids"]
                kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(columns, kinds)], names)

    dealt = words.repartition("share").sortWithinPartitions("share")
    return dealt.mapInArrow(encode, "block string, size int, numbers binary, counts binary, ids binary")


def _assemble(encoded: DataFrame, token_table: list[bytes]) -> DataFrame:
    """Put the ids of each block's words at their positions in the block's texts, and decode them."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_table)

    def texts_of(block: str, lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        table, tokens = _word_table(lists), pa.array(shared.value, pa.large_binary())
        with open_file(block) as source, pa.ipc.open_stream(source) as texts:
            for row in (row for batch in texts for row in batch.to_pylist()):
                sizes = np.array(row["sizes"], np.int64)
                ids, given = gather(*table, _unpacked(row["codes"], int(sizes.sum())))
                ids_per_text = per_text(sizes, given)
                columns = [as_binary(ids, ids_per_text), bytes_of_tokens(tokens, ids, ids_per_text)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), *columns], ["doc_id", "ids", "decoded"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lists = None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["block"] != block:
                if block is not None:
                    yield from texts_of(block, lists)
                block, lists = row["block"], []
            counts = _unpacked(row["counts"], row["size"]).astype(np.int64)
            numbers = np.cumsum(_unpacked(row["numbers"], row["size"]), dtype=np.int64)
            lists.append((numbers, counts, _unpacked(row["ids"], int(counts.sum()))))
        if block is not None:
            yield from texts_of(block, lists)

    return encoded.repartition("block").sortWithinPartitions("block").mapInArrow(
        assemble, "doc_id long, ids binary, decoded binary"
    )


def _word_table(lists: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's words in the order of their numbers, and how many each word has."""
    numbers, counts, ids = (np.concatenate(parts) for parts in zip(*lists))
    order = np.argsort(numbers)
    flat, _ = gather(ids, counts, order)
    return flat, counts[order]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every row of ``docs``, which has ``doc_id`` and ``text``.

    Returns ``doc_id, ids, decoded`` with one row per input row; ``ids`` holds
    unsigned 32-bit little-endian integers, and ``decoded`` the bytes they
    stand for.  Special tokens are ordinary text.  Null and empty texts have
    no ids; rows with null or repeated document ids are encoded one by one.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    work = Workspace(spark, "word-blocks")
    words = work.save(_to_blocks(texts, shares, f"{work.root}/texts"), "words")
    return _assemble(_encode_words(words, ranks), token_bytes(ranks))


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The token-byte table: the bytes of each id, as many as the vocabulary has."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def bytes_of_tokens(tokens: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Join ids with the token-byte table; ``sizes`` says how many ids make up each text."""
    if not len(ids):
        return pa.array([b""] * len(sizes), pa.binary())
    found = tokens.take(pa.array(ids))
    ends = np.frombuffer(found.buffers()[1], np.int64)[np.append(0, np.cumsum(sizes))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), found.buffers()[2]]).cast(pa.binary())


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Set ``decoded`` to the bytes that the column ``ids`` stands for; null ids decode to null."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        rows = [row or b"" for row in ids.to_pylist()]
        sizes = np.array([len(row) // 4 for row in rows], np.int64)
        joined = np.frombuffer(b"".join(rows), "<u4")
        decoded = bytes_of_tokens(pa.array(shared.value, pa.large_binary()), joined, sizes)
        return pc.if_else(ids.is_valid(), decoded, pa.scalar(None, pa.binary()))

    return encoded.withColumn("decoded", decode("ids"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_documents(spark.read.parquet(table_path(source_dir, "documents")), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
