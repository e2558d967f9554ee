"""Near duplicates against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import near_duplicates as module
from ratelens.llm.components import connected_components
from ratelens.llm.near_duplicates import linked_sets, near_duplicates
from ratelens.llm.shingles import minwise_tokens, shingle_set, word_hashes
from ratelens.llm.workspace import Workspace
from tests.llm.texts import documents, edited, odd_documents, prose, rows_of


def exact_sets(texts: dict[int, str | None], words: int) -> dict[int, frozenset]:
    sets = {}
    for doc_id, text in texts.items():
        found = (text or "").encode().lower().split()
        width = min(words, len(found))
        sets[doc_id] = frozenset(tuple(found[k : k + width]) for k in range(len(found) - width + 1)) if found else frozenset()
    return sets


def brute_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = exact_sets(texts, words)
    component = {doc_id: doc_id for doc_id in texts}
    for one in sorted(texts):
        for other in sorted(texts):
            common = len(sets[one] & sets[other])
            if other < one and common and 100 * common >= percent * len(sets[one] | sets[other]):
                low, high = sorted((component[one], component[other]))
                component = {doc_id: low if c == high else c for doc_id, c in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in texts}


def found(df) -> dict[int, tuple[int, int]]:
    return {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in df.collect() if row["doc_id"] is not None}


def copies_and_edits() -> list[str]:
    """Texts of which many are copies or lightly edited copies of the first."""
    base = prose(1, 150)
    texts = [base] * 5 + [edited(base, seed, seed % 9) for seed in range(1, 40)] + [prose(k) for k in range(50, 60)]
    return texts + [edited(prose(50), 3, 2), base.upper(), base.replace(" ", "\n"), "", "one word", "one word"]


@pytest.mark.parametrize("node_documents", [512, 4])
def test_components_equal_brute_force(spark, monkeypatch, node_documents):
    """Small nodes force crowded branches and shared blocks, which still connect the copies of one text."""
    monkeypatch.setattr(module, "NODE_DOCUMENTS", node_documents)
    texts = copies_and_edits() if node_documents > 4 else [edited(prose(1, 400), k, 1) for k in range(40)] + [prose(2)]
    result = found(near_duplicates(documents(spark, rows_of(texts)), words=3, percent=85))
    assert result == brute_force(dict(enumerate(texts)), 3, 85)


def test_a_crowd_is_linked_through_any_document(spark, monkeypatch):
    """Edited copies are like their original and not like each other, and it has neither the smallest nor the largest id."""
    monkeypatch.setattr(module, "NODE_DOCUMENTS", 4)
    original = prose(1, 400)
    texts = [edited(original, k, 8) for k in range(60)]
    texts[30] = original
    expected = brute_force(dict(enumerate(texts)), 3, 85)
    assert {component for _, component in expected.values()} == {0}
    assert found(near_duplicates(documents(spark, rows_of(texts)), words=3, percent=85)) == expected


def test_components_of_a_crowd_are_compared(spark, monkeypatch):
    """Links that only a comparison of all documents of a crowd finds join its components."""
    monkeypatch.setattr(module, "NODE_DOCUMENTS", 4)
    originals = [prose(1, 400), edited(prose(1, 400), 900, 12)]
    texts = {k: edited(originals[k % 2], k, 7) for k in range(40)} | {16: originals[0], 25: originals[1]}
    docs = documents(spark, rows_of([texts[k] for k in range(40)])).select("doc_id", "text")
    crowds = docs.select("doc_id", F.lit(0).cast("long").alias("crowd"))
    known = spark.createDataFrame([(k, 1) for k in range(1, 20, 2)], "node long, component long")
    work = Workspace(spark, "test-crowd")
    across = module._links_across(crowds, known, docs, 3, 85, work).unionByName(known.toDF("node", "other"))
    components = {row["node"]: row["component"] for row in connected_components(across, work).collect()}
    assert {k: components.get(k, k) for k in texts} == {k: c for k, (_, c) in brute_force(texts, 3, 85).items()}


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark)
    result = near_duplicates(docs)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result.count() == docs.count()
    rows = {row["doc_id"]: row for row in result.collect()}
    assert rows[100]["component_id"] == 0 and not rows[100]["kept"] and rows[0]["kept"]
    assert rows[None]["kept"] and rows[6]["n_shingles"] == rows[7]["n_shingles"] == rows[8]["n_shingles"] == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(edges, "node long, other long")
    rows = connected_components(df, Workspace(spark, "test-components")).collect()
    assert {row["node"]: row["component"] for row in rows} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_words_hash_alike_wherever_they_stand():
    hashes = word_hashes("Tree tree\tTREE x  tree é É".encode())
    assert hashes[0] == hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4
    long = " ".join(prose(k, 2000) for k in range(120)).encode()
    assert len(word_hashes(long)) == len(long.split()) and len(set(word_hashes(long).tolist())) == len(set(long.split()))


def test_tokens_agree_as_often_as_sets_are_similar():
    base = prose(5, 400)
    one, other = (shingle_set(text.encode(), 3) for text in (base, edited(base, 1, 20)))
    similarity = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
    assert abs(np.mean(minwise_tokens(one, 1024) == minwise_tokens(other, 1024)) - similarity) < 0.06


def test_links_are_exact_at_the_threshold():
    one, at_threshold, below = np.arange(100), np.arange(80), np.arange(79)
    label = linked_sets([x.astype(np.uint64) for x in (one, at_threshold)], 80)
    assert label[0] == label[1]
    label = linked_sets([x.astype(np.uint64) for x in (one, below)], 80)
    assert label[0] != label[1]
