"""The pipeline's stages keep clean documents and their columns, and take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from ratelens.llm.workspace import Workspace
from tests.llm.texts import documents, edited, odd_documents, prose, rows_of


def test_stages_in_turn(spark, scratch):
    passage = prose(99, 90)
    texts = [prose(k, 200) for k in range(20)] + [edited(prose(0, 200), 1, 3), prose(1, 200), None, " ", "123"]
    texts += [f"{prose(k, 90)} {passage} {prose(k + 9, 90)}" for k in range(100, 104)]
    docs, kept = documents(spark, rows_of(texts)), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = Workspace(spark, "test-pipeline").save(stage(spark, docs, scratch), f"stage-{number}")
        kept.append({row["doc_id"]: row for row in docs.collect()})
    languages, near, passages, mixed, encoded = kept
    assert set(languages) == set(range(29)) - {22, 23, 24}
    assert set(near) == set(languages) - {20, 21}
    assert set(passages) == set(near) and passage in passages[25]["text"]
    assert all(passage not in passages[k]["text"] and passages[k]["n_chars"] == len(passages[k]["text"]) for k in (26, 27, 28))
    assert set(mixed) <= set(passages) and set(encoded) == set(mixed)
    assert all(bytes(row["decoded"]).decode() == mixed[doc_id]["text"] for doc_id, row in encoded.items())


def test_odd_and_empty_tables_pass_all_stages(spark, scratch):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        columns = docs.columns
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            docs = Workspace(spark, "test-pipeline").save(stage(spark, docs, scratch), f"stage-{number}")
            assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns


def test_whole_run(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 50
