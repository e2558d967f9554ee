"""Repeated passages are cut once and other text stays."""

from __future__ import annotations

import numpy as np

from ratelens.llm.substring_dedup import chunk_digests, chunk_starts, remove_repeated_passages
from tests.llm.texts import documents, odd_documents, prose, rows_of


def chunks(text: str) -> list[int]:
    codes = np.frombuffer(text.encode(), np.uint8)
    return chunk_digests(codes, chunk_starts(codes)).tolist()


def test_chunks_resist_insertions():
    text = prose(1, 3000)
    whole, shifted = chunks(text), chunks("Some words put before. " + text)
    assert len(set(whole) - set(shifted)) <= 2
    assert len(text) / len(whole) < 80
    unspaced = "".join(prose(2, 3000).split())
    assert len(set(chunks(unspaced)) & set(chunks("xyz" + unspaced))) > 0.9 * len(set(chunks(unspaced)))


def test_later_copies_of_a_passage_go(spark):
    passage = prose(99, 80)
    texts = [f"{prose(k)} {passage} {prose(k + 50)}" for k in range(12)] + [prose(k) for k in range(200, 210)]
    rows = remove_repeated_passages(documents(spark, rows_of(texts)), spans_column="cut").collect()
    for row in rows:
        original = texts[row["doc_id"]]
        if 0 < row["doc_id"] < 12:
            raw, (span,) = original.encode(), row["cut"]
            cut = raw[span["start"] : span["end"]].decode()
            assert any(cut in earlier for earlier in texts[: row["doc_id"]])
            assert span["end"] - span["start"] > 0.6 * len(passage)
            assert row["text"].encode() == raw[: span["start"]] + raw[span["end"] :]
        else:
            assert row["text"] == original and row["cut"] is None


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns and result.count() == docs.count()
    texts = {row["doc_id"]: row["text"] for row in result.collect()}
    assert texts[6] is None and texts[7] == "" and len(texts[100]) < 40
    assert texts[None] == prose(7) and texts[0] == prose(0)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_ids_are_cut_by_their_own_text(spark):
    passage = prose(99, 80)
    accented = "é" * 700 + " " + prose(5, 60)
    rows = [(1, passage), (2, f"{prose(3)} {passage}"), (2, f"{prose(3)} {passage}"), (2, accented)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted(row["text"] for row in remove_repeated_passages(docs).collect() if row["doc_id"] == 2)
    assert accented in texts
    cut = [text for text in texts if text != accented]
    assert len(cut) == 2 and cut[0] == cut[1] and len(cut[0]) < len(prose(3)) + 0.4 * len(passage)


def test_a_chunk_in_most_documents_is_joined_whole(spark):
    passage = prose(99, 80)
    docs = documents(spark, rows_of([f"{prose(k, 30)} {passage}" for k in range(300)]))
    rows = remove_repeated_passages(docs, spans_column="cut").collect()
    assert len(rows) == 300 and sum(row["cut"] is not None for row in rows) == 299
