"""Search results equal those of scoring every document."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from ratelens.llm import search as module
from ratelens.llm.search import B, K1, search
from tests.llm.texts import ODD_TEXTS, documents, odd_documents, prose, rows_of


def exhaustive(texts: list[str | None], query: str | None, k: int) -> list[tuple[int, float]]:
    counts = [Counter((text or "").encode().lower().split()) for text in texts]
    held = [sum(count.values()) for count, text in zip(counts, texts) if text is not None]
    mean, scores = sum(held) / len(held), {}
    for term in set((query or "").encode().lower().split()):
        uses = sum(term in count for count in counts)
        weight = math.log1p((len(held) - uses + 0.5) / (uses + 0.5))
        for doc_id, count in enumerate(counts):
            if term in count:
                norm = K1 * (1 - B + B * sum(count.values()) / mean)
                scores[doc_id] = scores.get(doc_id, 0) + weight * count[term] * (K1 + 1) / (count[term] + norm)
    return sorted(((doc_id, round(score, 9)) for doc_id, score in scores.items()), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("shard", [8192, 32])
def test_results_equal_exhaustive_scoring(spark, monkeypatch, shard):
    """Small shards make merging matter."""
    monkeypatch.setattr(module, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(module, "PASS_TERMS", 60)
    monkeypatch.setattr(module, "QUERIES_TOGETHER", 2)
    texts = [prose(k, 20 + k) for k in range(90)] + ODD_TEXTS + [prose(3, 23)] * 3
    asked = [prose(3, 23), "the of", prose(70, 90)[:300], "", None, "unheardof", "one one two"]
    queries = spark.createDataFrame(list(enumerate(asked)), "query_id long, text string")
    found = {}
    for row in search(documents(spark, rows_of(texts)), queries, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["doc_id"], round(row["score"], 9)))
    for query_id, query in enumerate(asked):
        wanted = exhaustive(texts, query, 5)
        assert [x[0] for x in found.get(query_id, [])] == [x[0] for x in wanted]
        assert [x[1] for x in found.get(query_id, [])] == pytest.approx([x[1] for x in wanted], abs=1e-7)


@pytest.mark.parametrize("block", [4, 32])
def test_blocks_that_cannot_win_are_skipped(monkeypatch, block):
    """Five groups of texts with words of their own: a query needs the blocks of its group alone."""
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", block)
    texts = [" ".join(f"w{k % 5}x{k // 5 * n % 12}" for n in range(30)).encode() for k in range(1000)]
    held = [(k, *module.text_terms(text)) for k, text in enumerate(texts)]
    shard = module.Shard.of_documents(held)
    asked = module.Queries.of_terms([k for k, _, _ in held[:50]], [terms for _, terms, _ in held[:50]])
    held_terms, places = shard.places(asked.vocabulary)
    assert held_terms.all()
    weights = np.log1p((1000 - shard.counts[places] + 0.5) / (shard.counts[places] + 0.5))
    pruned, whole = (module.ScoredShard(shard, asked, weights, 30.0) for _ in range(2))
    whole.bounds = whole.bounds + 1e6
    found = pruned.search(0, 50, 5, np.zeros(50))
    for some, every in zip(found, whole.search(0, 50, 5, np.zeros(50))):
        assert some.tolist() == every.tolist()
    assert pruned.scored_blocks < 0.5 * pruned.all_blocks and whole.scored_blocks == whole.all_blocks


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert search(docs, queries).filter("query_id = 0 AND rank <= 3 AND doc_id IN (0, 100)").count() == 3
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0
