"""Languages from text and from the evidence around it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratelens.llm.languages import (
    FEATURES,
    Profiles,
    address_suffix,
    domain_name,
    host_name,
    identify_languages,
    learn_profiles,
    suffix_languages,
    trigram_features,
    visible_text,
)
from tests.llm.texts import odd_documents

SENTENCES = {
    "en": "The quick reader thought that nothing in the world would ever be as good as this little house with the garden",
    "de": "Der schnelle Leser dachte, dass nichts auf der Welt jemals so gut sein würde wie dieses kleine Haus mit Garten",
    "fr": "Le lecteur rapide pensait que rien au monde ne serait jamais aussi bon que cette petite maison avec le jardin",
}
EVIDENCE = "doc_id long, text string, declared string, address string"


def profiles(spark):
    rows = [(" ".join(text.split()[k:] + text.split()[:k]), language) for language, text in SENTENCES.items() for k in range(15)] * 20
    return learn_profiles(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, language string"))


def languages(spark, rows) -> dict[int, tuple[str, bool]]:
    found = identify_languages(spark.createDataFrame(rows, EVIDENCE), profiles(spark))
    return {row["doc_id"]: (row["language"], row["accepted"]) for row in found.collect()}


def test_text_and_evidence(spark):
    rows = [
        (1, "this house would be good for the reader", None, None),
        (2, "dieses Haus würde gut sein", "en-GB", "https://www.example.com/x"),
        (3, "ein", None, "http://host.example.de/page"),
        (4, "zz", "fr", "http://host.example.fr:80/"),
        (5, None, "en", None),
        (6, "12345 !!", "en", None),
        (7, "Читатель думал, что ничего в мире не будет лучше этого дома", "fr", None),
    ]
    found = languages(spark, rows)
    assert [found[k][0] for k in range(1, 8)] == ["en", "de", "de", "fr", "und", "und", "und"]
    assert [found[k][1] for k in range(1, 8)] == [True] * 4 + [False] * 3


def test_every_declared_language_has_a_profile(spark):
    """Codes of languages are made up; regional forms count as their language."""
    codes = [f"{a}{b}{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefghi"]
    rows = [(f"text of {code}", code) for code in codes] + [("one more text", "aaa-XY"), ("and another", "AAA_zz")]
    learnt = learn_profiles(spark.createDataFrame(rows, "text string, language string"))
    assert learnt.languages == codes and learnt.log_probabilities.shape[0] == len(codes) > 500


def test_a_thousand_languages(spark):
    """Codes and profiles are made up; each language favours a trigram of its own."""
    codes = [f"{a}{b}{c}" for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"]
    table = np.full((1000, FEATURES), 0.5)
    for k, word in enumerate(codes):
        table[k, trigram_features(word.encode())] += 200
    learnt = Profiles(codes, np.log(table / table.sum(axis=1, keepdims=True)))
    rows = [(k, " ".join([codes[k]] * 9), None, f"https://h{k % 3}.example.org/") for k in range(0, 1000, 50)]
    found = {row["doc_id"]: row["language"] for row in identify_languages(spark.createDataFrame(rows, EVIDENCE), learnt).collect()}
    assert found == {k: codes[k] for k in range(0, 1000, 50)}


def test_suffixes_name_countries(spark):
    suffixes = ["ca", "uk", "ar", "ua", "com", None]
    rows = spark.createDataFrame([(k, suffix) for k, suffix in enumerate(suffixes)], "k int, suffix string")
    found = [row[0] for row in rows.orderBy("k").select(suffix_languages(F.col("suffix"))).collect()]
    assert found == [["en", "fr"], ["en"], ["es"], ["uk"], None, None]


def test_a_host_tells_where_the_text_does_not(spark):
    usual = [(k, SENTENCES["fr"], None, f"https://{'a' if k % 2 else 'b'}.site.example/") for k in range(40)]
    rows = [*usual, (90, "xyz", None, "https://a.site.example/q"), (91, "xyz", None, "https://new.other.example/q")]
    found = identify_languages(spark.createDataFrame(rows, EVIDENCE), profiles(spark)).filter("doc_id >= 90")
    assert {row["doc_id"]: row["language"] for row in found.collect()}[90] == "fr"


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumns({"declared": F.col("lang"), "address": F.col("source")})
    assert identify_languages(docs, profiles(spark)).count() == docs.count()
    assert identify_languages(docs.limit(0), profiles(spark)).count() == 0
    none = learn_profiles(docs.limit(0).withColumn("language", F.lit("en")))
    assert {row["language"] for row in identify_languages(docs, none).collect()} == {"und"}


def test_addresses_and_markup(spark):
    html = '<html><style>p{x}</style><p class="a">One <b>two</b><!-- no --><script>var t="</p>";</script></html>'
    df = spark.createDataFrame([("https://u@www.Example.FR:80/a?b", html)], "url string, html string")
    host = host_name(F.col("url"))
    row = df.select(host, address_suffix(F.col("url")), domain_name(host), visible_text(F.col("html"))).first()
    assert tuple(row)[:3] == ("www.example.fr", "fr", "example.fr") and row[3].split() == ["One", "two"]
