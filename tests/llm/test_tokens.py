"""Token ids equal those of the tokenizer libraries, and survive packing, files and decoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ratelens.llm import bpe, token_files
from ratelens.llm.pretokens import split_words
from ratelens.llm.token_files import TokenFile, TokenFileWriter, pack_ids, read_token_files, unpack_ids, write_token_files
from ratelens.llm.workspace import Workspace
from tests.llm.texts import ODD_TEXTS, odd_documents, prose


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_words_join_to_the_text():
    texts = [*ODD_TEXTS, prose(1), " leading", "trailing ", "a b"]
    words, at = split_words(pa.array(texts, pa.string())), 0
    for text, count in zip(texts, words.words_per_text):
        assert b"".join(words.vocabulary[code] for code in words.codes[at : at + count]) == (text or "").encode()
        at += count


def test_encoding_equals_the_library_and_decodes(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "PART_BYTES", 500)
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 2000)
    encoding = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd_documents(spark)
    encoded = bpe.encode_documents(docs, ranks).cache()
    found = encoded.collect()
    texts = [(row["doc_id"], row["text"] or "") for row in docs.collect()]
    wanted = [(doc_id, encoding.encode_ordinary(text), text.encode()) for doc_id, text in texts]
    result = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist(), bytes(row["decoded"])) for row in found]
    assert sorted(result, key=str) == sorted(wanted, key=str)
    again = bpe.decode_ids(encoded.drop("decoded"), ranks)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert bpe.encode_documents(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert np.array_equal(unpack_ids(packed, bits, len(ids)), ids)


def test_random_access(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 50_257, size).astype(np.uint32) for size in (0, 3, 200, 64, 0, 700, 1)]
    path = str(tmp_path / "ids")
    writer = TokenFileWriter(pa.OSFile(path, "wb"), 50_257)
    for doc_id, ids in enumerate(texts):
        writer.add(np.array([doc_id]), ids, np.array([len(ids)]))
    writer.close()
    held = TokenFile(pa.OSFile(path))
    for doc_id in reversed(range(len(texts))):
        assert np.array_equal(held.documents(doc_id, doc_id + 1)[0], texts[doc_id])
    assert held.bits == 16


def test_files_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs, work = odd_documents(spark), Workspace(spark, "test-tokens")
    files = work.save(write_token_files(docs.repartition(5), path, f"{work.root}/files"), "list")
    found = sorted((row["doc_id"], row["start"], tuple(np.frombuffer(row["ids"], "<u4"))) for row in read_token_files(files).collect())
    wanted, start = [], 0
    for doc_id, text in sorted((row["doc_id"], row["text"] or "") for row in docs.collect() if row["doc_id"] is not None):
        ids = (*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID)
        wanted.append((doc_id, start, ids))
        start += len(ids)
    assert found == wanted
    none = work.save(write_token_files(docs.limit(0), path, f"{work.root}/none"), "no-list")
    assert read_token_files(none).count() == 0
