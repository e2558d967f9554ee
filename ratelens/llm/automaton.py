"""Byte-level BPE by way of an automaton that is compiled from the merges.

The automaton reads token ids and accepts exactly the sequences that merging
produces.  Every beginning of a word has one such sequence, so a word's ids are
those on the one path that spells it, and no place of the word is passed twice
in looking for it.  Texts are split into words first, and each distinct word is
encoded once.  Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers.pre_tokenizers import ByteLevel

from ratelens.llm.bpe import bytes_of_tokens
from ratelens.llm.pretokens import as_binary, gather, in_parts, per_text, split_words
from ratelens.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text encoded at a time.
PART_BYTES = 3 << 20
# Entries of each table that a worker fills as it goes before it starts afresh.
KNOWN_ENTRIES = 500_000


class TokenAutomaton:
    """Deterministic automaton of the token sequences that a list of merges allows.

    It starts with one state, in which every single byte may follow every
    other.  Each merge of ``left`` and ``right`` is then built in by a gadget:
    arcs labelled ``left`` lead to a copy of their target that lacks the arc
    ``right``, and new arcs, labelled with the merged token, lead from where
    those arcs start to where ``right`` led.  All arcs of a label end in one
    state, and a copy lacks one arc more than its original, so it is enough to
    store that arc.  Rows of the transition table are filled when first read.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.labels = {text: number for text, number in vocabulary.items() if len(text) == 1}
        self.after = dict.fromkeys(self.labels.values(), 0)
        self.owner: list[int | None] = [None]
        self.gadgets: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.table: dict[tuple[int, int], int] = {}
        for left, right in merges:
            self._build_in(left, right, vocabulary[left + right])
        # Lengths that tokens can have where a text goes on with these up to four characters, longest first.
        found: dict[str, set[int]] = {}
        for text in self.labels:
            found.setdefault(text[:4], set()).add(len(text))
        self.sizes = {start: self._sizes_from(start, longer) for start, longer in found.items()}

    def _sizes_from(self, start: str, longer: set[int]) -> list[int]:
        shorter = {size for size in range(1, len(start)) if start[:size] in self.labels}
        return sorted(longer | shorter, reverse=True)

    def _build_in(self, left_text: str, right_text: str, merged: int) -> None:
        left, right = self.labels.get(left_text), self.labels.get(right_text)
        if left is None or right is None or not self._has_arc(self.after[left], right):
            return  # the two never meet, so no sequence holds the merged token
        self.after[merged] = self.after[right]
        self.born[merged] = self.gadgets[left, right] = self.after[left] = len(self.owner)
        self.halves[merged] = (left, right)
        self.owner.append(left)
        self.labels[left_text + right_text] = merged

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether no gadget took the arc ``token``, or that of a token it grew from, out of ``state``.

        A merged token's arc starts where that of its left half did, and its
        target was that of its right half, so both inherit the gadgets older
        than themselves.
        """
        last, newest = self.owner[state], state
        while last is not None:
            first, until = token, math.inf
            while first is not None:
                if self.gadgets.get((last, first), math.inf) <= min(newest, until):
                    return False
                until = self.born.get(first)
                first = self.halves[first][0] if until else None
            newest = self.born.get(last, 0) - 1
            last = self.halves[last][1] if last in self.halves else None
        return True

    def step(self, state: int, token: int) -> int:
        """Fill in the table: the state that ``token`` leads to, or -1 where there is no such arc."""
        if len(self.table) >= KNOWN_ENTRIES:
            self.table.clear()
        target = self.table[state, token] = self.after[token] if self._has_arc(state, token) else -1
        return target

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given with a character for each byte."""
        labels, table, sizes, length = self.labels, self.table, self.sizes, len(word)
        path, ids, at, closed = [(0, 0)], [], 0, set()
        while at < length:
            state = path[-1][1]
            start = word[at : at + 4]
            while start not in sizes:
                start = start[:-1]
            for size in sizes[start]:
                end = at + size
                token = labels.get(word[at:end]) if end <= length and end not in closed else None
                if token is None:
                    continue
                target = table.get((state, token))
                if target is None:
                    target = self.step(state, token)
                if target >= 0:
                    path.append((end, target))
                    ids.append(token)
                    break
            else:
                # No path through here reaches the end of the word.
                closed.add(at)
                path.pop()
                ids.pop()
            at = path[-1][0]
        return ids


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    their order for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(code if code in printable else next(others)) for code in range(256)]


class Encoder:
    """A tokenizer file as an automaton, with the strings that are tokens of their own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        model, splitter, added = given["model"], given["pre_tokenizer"] or {}, given["added_tokens"]
        plain = model["type"] == "BPE" and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        special_cases = [given["normalizer"], splitter.get("add_prefix_space"), model.get("ignore_merges"), model.get("dropout")]
        edges = [token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")]
        if not plain or any(special_cases + edges) or not set(byte_characters()) <= set(model["vocab"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self.space = byte_characters()[ord(" ")]
        self.added = {token["content"]: token["id"] for token in added}
        code = {character: byte for byte, character in enumerate(byte_characters())}
        by_id = {token: bytes(code[character] for character in text) for text, token in model["vocab"].items()}
        by_id |= {token: text.encode() for text, token in self.added.items()}
        self.arc_labels = [by_id.get(token, b"") for token in range(max(by_id) + 1)]
        self.known: dict[bytes, bytes] = {}

    def word_ids(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_ENTRIES:
                self.known.clear()
            if word.removeprefix(b" ").isalpha():
                # ASCII letters after at most one space are never split.
                parts = [word.decode().replace(" ", self.space)]
            else:
                parts = [part for part, _ in self.splitter.pre_tokenize_str(word.decode())]
            found = np.array([token for part in parts for token in self.automaton.encode(part)], "<u4").tobytes()
            self.known[word] = found
        return found

    def pieces(self, texts: list[str | None]) -> tuple[list[str], list[int], np.ndarray]:
        """Texts cut at added tokens: the pieces, the id of those that are one (else -1), and how many each text has."""
        cut = re.compile("|".join(f"({re.escape(text)})" for text in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        pieces, fixed, counts = [], [], []
        for text in texts:
            start, before = 0, len(pieces)
            for found in cut.finditer(text or ""):
                pieces += [text[start : found.start()], ""]
                fixed += [-1, self.added[found.group()]]
                start = found.end()
            pieces.append((text or "")[start:])
            fixed.append(-1)
            counts.append(len(pieces) - before)
        return pieces, fixed, np.array(counts, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each has."""
        pieces, fixed, pieces_per_text = self.pieces(texts)
        words = split_words(pa.array(pieces, pa.string()))
        runs = [self.word_ids(word) for word in words.vocabulary]
        lengths = np.array([len(run) // 4 for run in runs], np.int64)
        ids, given = gather(np.frombuffer(b"".join(runs), "<u4"), lengths, words.codes)
        sizes, alone = per_text(words.words_per_text, given), np.flatnonzero(np.array(fixed) >= 0)
        ids = np.insert(ids, (np.cumsum(sizes) - sizes)[alone], np.array(fixed)[alone].astype(np.uint32))
        sizes[alone] = 1
        return ids, per_text(pieces_per_text, sizes)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every row of ``docs``, which has ``doc_id`` and ``text``.

    Returns ``doc_id, ids, decoded`` with one row per input row; ``ids`` holds
    unsigned 32-bit little-endian integers, and ``decoded`` the UTF-8 bytes of
    the text they stand for.  Strings that the tokenizer lists as added
    tokens get their own ids.  Null and empty texts have no ids.  Texts of any
    length are encoded whole; each row is encoded by itself, so null and
    repeated document ids make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(shared.value.arc_labels, pa.large_binary())
        for part in in_parts(batches, PART_BYTES):
            ids, sizes = shared.value.encode(part.column("text").to_pylist())
            columns = [part.column("doc_id"), as_binary(ids, sizes), bytes_of_tokens(labels, ids, sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Set ``decoded`` to the UTF-8 bytes of the text that the column ``ids`` stands for.

    Bytes that are not UTF-8, as ids cut from their text can leave, become
    replacement characters.  Null ids decode to an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file).arc_labels)

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        rows = [row or b"" for row in ids.to_pylist()]
        sizes = np.array([len(row) // 4 for row in rows], np.int64)
        labels = pa.array(shared.value, pa.large_binary())
        written = bytes_of_tokens(labels, np.frombuffer(b"".join(rows), "<u4"), sizes)
        return pa.array([text.decode(errors="replace").encode() for text in written.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))


def automaton_encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_documents(spark.read.parquet(table_path(source_dir, "documents")), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
