"""The merge automaton gives the ids that merging gives, and its labels spell the text."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm import automaton
from ratelens.llm.automaton import Encoder, TokenAutomaton, decode_ids, encode_documents
from tests.llm.texts import documents, odd_documents, prose, rows_of


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Apply the merges one after the other, each from left to right."""
    parts = list(word)
    for left, right in merges:
        at = 0
        while at < len(parts) - 1:
            if parts[at] == left and parts[at + 1] == right:
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


def test_every_short_word_of_random_merges():
    for seed in range(60):
        draw, tokens, merges = random.Random(seed), list("abc"), []
        while len(merges) < 12:
            left, right = draw.choice(tokens), draw.choice(tokens)
            if left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        built = TokenAutomaton({text: number for number, text in enumerate(tokens)}, merges)
        for size in range(1, 8):
            for word in map("".join, itertools.product("abc", repeat=size)):
                assert [tokens[number] for number in built.encode(word)] == merged(word, merges), (merges, word)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], automaton.TOKENIZER_FILE)


def test_all_characters_and_added_tokens(path, monkeypatch):
    monkeypatch.setattr(automaton, "KNOWN_ENTRIES", 1000)
    draw = random.Random(5)
    every = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xE000]
    draw.shuffle(every)
    texts = ["".join(every[k : k + 40]) for k in range(0, len(every), 40)]
    short = ["a", "e", " ", "  ", "th", "\n", "<|endoftext|>", "<|endo", "0", "'s", "\x85", "　", "\x1c"]
    texts += ["".join(draw.choices(short, k=30)) for _ in range(2000)]
    ids, sizes = Encoder(path).encode(texts)
    wanted = [found.ids for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(found) for found in wanted]
    assert ids.tolist() == [token for found in wanted for token in found]


def test_documents_equal_the_library(spark, path, monkeypatch):
    monkeypatch.setattr(automaton, "PART_BYTES", 500)
    tokenizer = Tokenizer.from_file(path)
    long_text = prose(3, 60_000) + " <|endoftext|> " + "b" * 50_000
    docs = odd_documents(spark).unionByName(documents(spark, rows_of([long_text], 200)), allowMissingColumns=True)
    encoded = encode_documents(docs, path)
    found = encoded.collect()
    assert sorted(map(str, decode_ids(encoded, path).collect())) == sorted(map(str, found))
    result = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"].decode()) for row in found]
    wanted = []
    for doc_id, text in ((row["doc_id"], row["text"] or "") for row in docs.collect()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        wanted.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(result, key=str) == sorted(wanted, key=str)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_ids_cut_from_their_text_decode_like_the_library(spark, path):
    tokenizer = Tokenizer.from_file(path)
    ids = tokenizer.encode("日本語 😀 text", add_special_tokens=False).ids
    cut = [ids[1:], ids[:-4], [], [50256, 50256]]
    rows = [(np.array(part, "<u4").tobytes(),) for part in cut]
    found = decode_ids(spark.createDataFrame(rows, "ids binary").withColumn("at", F.monotonically_increasing_id()), path)
    texts = [row["decoded"].decode() for row in found.orderBy("at").collect()]
    assert texts == [tokenizer.decode(part, skip_special_tokens=False) for part in cut]
