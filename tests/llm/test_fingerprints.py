"""Fingerprints follow the text, and every document meets its successor."""

from __future__ import annotations

import hashlib

import numpy as np

from ratelens.llm.fingerprints import compare_with_edits, likeness, spot_signatures
from tests.llm.texts import documents, edited, odd_documents, prose, rows_of


def test_every_document_is_compared_with_the_next(spark):
    docs = odd_documents(spark).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = {row["doc_id"]: row for row in compare_with_edits(docs).collect()}
    ordered = sorted((row["doc_id"], row["text"] or "") for row in docs.collect())
    assert len(rows) == len(ordered)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        signatures = [spot_signatures(x) for x in (text, changed, following)]
        assert rows[doc_id]["near_edited"] == likeness(signatures[0], signatures[1])
        assert rows[doc_id]["near_next"] == likeness(signatures[0], signatures[2])
    assert rows[0]["fingerprint"] == rows[100]["fingerprint"]


def test_repeats_single_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert compare_with_edits(docs).count() == docs.count() - 1
    assert compare_with_edits(docs.limit(0)).count() == 0
    (row,) = compare_with_edits(documents(spark, rows_of(["abcd"]))).collect()
    assert row["edited_sha256"] == hashlib.sha256(b"abab").hexdigest() and row["near_next"] == 1


def test_likeness_falls_with_edits():
    base = prose(3, 600)
    near = [likeness(spot_signatures(base), spot_signatures(edited(base, 1, changes))) for changes in (0, 10, 60, 300)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.85
    assert likeness(spot_signatures(base), spot_signatures(prose(4, 600))) < 0.05
    assert likeness(np.arange(10), np.arange(4), at_least=0.5) == 0 and likeness(np.arange(10), np.arange(4)) == 0.4


def test_texts_without_letters_differ():
    assert likeness(spot_signatures("12 34 56"), spot_signatures("78 90 +")) == 0
    assert len(spot_signatures(" \n ")) == 0
