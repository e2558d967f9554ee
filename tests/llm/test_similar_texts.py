"""The join on rare signatures finds exactly the pairs that comparing all with all finds."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ratelens.llm.fingerprints import likeness, spot_signatures
from ratelens.llm.similar_texts import similar_classes, similar_texts
from tests.llm.texts import documents, edited, odd_documents, prose, rows_of


@pytest.mark.parametrize("at_least", [0.5, 0.8, 1.0])
def test_pairs_equal_brute_force(spark, at_least):
    draw, sets = random.Random(3), []
    for base in range(12):
        # Sets of 1 to 60 signatures, each with copies that lack or add some.
        whole = draw.sample(range(-300, 300), draw.randint(1, 60))
        sets += [whole] + [[x for x in whole if draw.random() > cut] + draw.sample(range(900, 999), more) for cut, more in ((0.05, 0), (0.1, 3), (0.2, 0), (0.4, 1))]
    sets = [set(found) for found in {frozenset(found) for found in sets if found}]
    rows = [(k, sorted(found)) for k, found in enumerate(sets)]
    frame = spark.createDataFrame(rows, "class_id long, signatures array<int>").repartition(5)
    found = {frozenset((row["class_id"], row["other_id"])): row["likeness"] for row in similar_classes(frame, at_least).collect()}
    alike = {frozenset((a, b)): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(range(len(sets)), 2)}
    assert found == {pair: value for pair, value in alike.items() if value >= at_least}
    assert at_least == 1 or len(found) > 10


def test_documents_with_copies_and_odd_rows(spark):
    texts = [prose(k, 300) for k in range(5)]
    texts += [edited(texts[0], k, 8) for k in range(4)] + [texts[1]] * 30
    docs = odd_documents(spark).unionByName(documents(spark, rows_of(texts, 1000)), allowMissingColumns=True)
    found = similar_texts(docs).collect()
    signed = [(row["doc_id"], spot_signatures(row["text"] or "")) for row in docs.collect() if row["doc_id"] is not None]
    signed = [(doc_id, signatures) for doc_id, signatures in signed if len(signatures)]
    first = {}
    for doc_id, signatures in sorted(signed, key=lambda row: row[0]):
        first.setdefault(signatures.tobytes(), (doc_id, signatures))
    links = {own: sum(own != other and likeness(a, b) >= 0.8 for other, b in first.values()) for own, a in first.values()}
    wanted = sorted((doc_id, (own := first[signatures.tobytes()][0]), links[own]) for doc_id, signatures in signed)
    assert sorted(map(tuple, found)) == wanted and max(links.values()) >= 3
    assert similar_texts(docs.filter(F.lit(False))).count() == 0
