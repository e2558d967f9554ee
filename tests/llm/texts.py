"""Small made-up documents, ordinary and odd, for the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an be co di er fu go hi in ju ka lo me no or pe qu ri sa to un vi we xo ya zu".split()


def prose(seed: int, words: int = 120) -> str:
    """Invented words, with a common English word now and then."""
    draw = random.Random(seed)
    made = [
        draw.choice(("the", "of", "and", "to"))
        if draw.random() < 0.25
        else "".join(draw.choices(SYLLABLES, k=draw.randint(2, 4)))
        for _ in range(words)
    ]
    return " ".join(made)


def edited(text: str, seed: int, changes: int) -> str:
    """The text with some words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for place in draw.sample(range(len(words)), changes):
        words[place] = f"new{seed}x{place}"
    return " ".join(words)


ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "Two words",
    "a" * 70_000,
    "日本語の文章です。 これは　全角の空白　です。",
    "non breaking space  double   triple \n\n lines ",
    "nul\x00byte and \x1c separator",
    "<|endoftext|> is ordinary here",
    "THE SAME THE SAME THE SAME THE SAME THE SAME THE SAME",
]


def rows_of(texts: list[str | None], start: int = 0) -> list[tuple]:
    return [(start + k, text, "en", f"host{k % 3}.example.org", len(text or "")) for k, text in enumerate(texts)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Ordinary and odd texts with nulls in every column, a repeated row, a tie and clashing extra columns."""
    rows = rows_of([prose(k) for k in range(6)] + ODD_TEXTS)
    rows += [rows[0], (100, prose(0), None, None, None), (None, prose(7), None, "host1.example.org", None)]
    clashing = ["node", "other", "members", "digest", "cell", "row", "spans", "home", "ids", "component_id", "tokens", "probability"]
    return documents(spark, rows).select("*", *[F.lit(f"own {name}").alias(name) for name in clashing])
