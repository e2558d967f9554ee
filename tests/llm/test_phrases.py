"""Phrases and their scores equal a plain count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratelens.llm import phrases
from ratelens.llm.phrases import Batch, frequent_phrases, score_phrases
from ratelens.llm.workspace import Workspace
from tests.llm.texts import documents, odd_documents, rows_of

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def counted(rows: list[tuple[str | None, str | None]], longest: int) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for language, text in rows:
        counts = found.setdefault(language or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts[""] += len(words)
            for size in range(1, longest + 1):
                counts.update(" ".join(words[k : k + size]) for k in range(len(words) - size + 1))
    return found


def scored(counts: Counter, support: int) -> set[tuple]:
    """Phrases of one language with their weakest cut, by the definition."""
    kept, result = {p: f for p, f in counts.items() if " " in p and f >= support}, set()
    for phrase, a in kept.items():
        words, cuts = phrase.split(" "), []
        if any(f" {phrase} " in f" {longer} " and f >= a for longer, f in kept.items() if longer != phrase):
            continue
        for k in range(1, len(words)):
            left, right = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
            cuts.append((1000 * a * counts[""] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.add((phrase, a, left, right, counts[""], score))
    return result


def compare(docs: DataFrame, support: int, longest: int) -> int:
    rows = [(row["lang"], row["text"]) for row in docs.collect()]
    frequent = Workspace(docs.sparkSession, "test-phrases").save(frequent_phrases(docs, support, longest), "frequent")
    wanted = counted(rows, longest)
    expected = {(lang, p, f) for lang, counts in wanted.items() for p, f in counts.items() if p and f >= support}
    expected |= {(lang, "", counts[""]) for lang, counts in wanted.items() if counts[""]}
    assert {(row["lang"], row["phrase"], row["f"]) for row in frequent.collect()} == expected
    result = {tuple(row) for row in score_phrases(frequent).collect()}
    assert result == {(lang, *row) for lang, counts in wanted.items() for row in scored(counts, support)}
    return len(result)


def made_up_texts(count: int) -> list[str]:
    draw = random.Random(2)
    words = ["New", "york", "CITY", "river", "the", "of", "É", "été"]
    return ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(60)) for _ in range(count)]


def test_phrases_equal_a_plain_count(spark):
    languages = ["en", None, "fr", "a language of its own", "a language of its own too"]
    rows = [(k, text, languages[k % 5], None, None) for k, text in enumerate(made_up_texts(150))]
    # A third of all rows repeat one text, under one id.
    rows += [(7, "hot hot hot new phrase", "en", "src", 1)] * 75
    assert compare(documents(spark, rows).repartition(9), 11, 4) > 50


def test_odd_texts(spark):
    assert compare(odd_documents(spark), 2, 5) > 0
    assert frequent_phrases(odd_documents(spark).limit(0)).count() == 0
    assert compare(documents(spark, rows_of([None, "", " . "])), 1, 5) == 0


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 50)
    text = "; ".join(made_up_texts(3)) + "x" * 500 + " end"
    table = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    parts = list(phrases._batches(iter([table])))
    assert len(parts) > 10
    found = Counter(part.text(k, 2) for part in parts for k in part.runs(2)[1].nonzero()[0])
    assert found == Counter({p: f for p, f in counted([("en", text)], 2)["en"].items() if " " in p})


def test_few_texts_spell_out_a_phrase(spark):
    # Made-up texts that all hold the same phrase, in 50 tasks.
    texts = spark.range(400).selectExpr("'en' AS lang", "concat('one two ', id) AS text").repartition(50)
    found = phrases._frequent(texts, 1, np.zeros(phrases.FILTER_BITS // 8, np.uint8), 400)
    assert {row["f"] for row in found.collect()} == {400}
    spelled = [row["phrase"] for row in phrases._spelled_out(texts, 1, phrases._as_filter(found)).collect() if row["size"]]
    assert set(spelled) == {"one", "two"}
    assert len(spelled) < 40


def test_scores_beyond_64_bits(spark):
    many = 10**12
    rows = [("en", 0, "", 9 * 10**15), ("en", 1, "a", many), ("en", 1, "b", many + 1), ("en", 2, "a b", many)]
    frequent = spark.createDataFrame(rows, "lang string, size int, phrase string, f long")
    wanted = 1000 * many * 9 * 10**15 // (many * (many + 1))
    assert [row["score"] for row in score_phrases(frequent).collect()] == [wanted]


def test_keys_differ_between_languages():
    batch = Batch(pa.array(["en", "fr"]), pa.array(["one two", "one two"]))
    assert len(set(batch.runs(1)[0].tolist())) == 4
