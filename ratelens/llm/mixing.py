"""Mixing documents to target shares of source, language and topic.

Iterative proportional fitting rakes the token counts of the cells (source,
language, topic) until their sums meet the target of every value of every
dimension.  The ratio of a cell's fitted to its actual tokens calibrates how
often its documents are sampled; those of rare cells may repeat, so that they
do not thin out all others.  All steps are DataFrame
operations; only the cells, not the documents, are fitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

DIMENSIONS = ("source", "language", "topic")
# Targets are the actual shares to this power: 1 keeps them, 0 makes all values equal.
TEMPERATURE = 0.9
# Fitting stops when every sum is within this part of its target.
TOLERANCE = 0.001
MAX_ROUNDS = 40
# Cells with this share of the tokens are sampled without repeats; the rest,
# those that the mixture raises most, may repeat.
UNREPEATED_SHARE = 0.95
# Rounds of fitting planned as one query.
ROUNDS_PER_QUERY = 4

# Phrases that tell the topic of a text; the first topic that matches counts.
TOPIC_PHRASES = {
    "legal": ["license", "copyright", "rights reserved"],
    "contact": ["phone", "email", "@"],
    "technical": ["token", "password", "api_key", "http"],
}
OTHER_TOPIC = "general"


def token_count(text: Column) -> Column:
    """Number of words and punctuation runs of a text, a stand-in for its tokens; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("double")


def topic_of(text: Column, topics: dict[str, list[str]]) -> Column:
    """The first topic with one of its phrases in ``text``, in any case, else ``general``."""
    lower, found = F.lower(text), F.lit(OTHER_TOPIC)
    for topic, phrases in reversed(topics.items()):
        held = [F.contains(lower, F.lit(phrase)) for phrase in phrases]
        found = F.when(reduce(Column.__or__, held), topic).otherwise(found)
    return found


def tempered_targets(cells: DataFrame, dimension: str, temperature: float) -> DataFrame:
    """Target share of each value of ``dimension``: its share of tokens to a power, summing to 1."""
    totals = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    raised = totals.select(dimension, F.pow("tokens", F.lit(temperature)).alias("raised"))
    return raised.select(dimension, (F.col("raised") / raised_sum(raised)).alias("target"))


def raised_sum(raised: DataFrame) -> Column:
    """Sum of a column over all rows, as a scalar subquery."""
    return raised.agg(F.sum("raised")).scalar()


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame], work: Workspace) -> DataFrame:
    """Rake ``cells`` to ``targets``; adds ``fitted``, the cell's share of the mixture.

    ``cells`` has the dimensions and ``tokens``, which must be positive;
    ``targets`` has a table ``(value, target)`` for each dimension.  Values
    that a dimension's targets lack get the share 0.  Where targets
    contradict each other, the last dimension's are met and the others
    approached.
    """
    fitted = cells
    for dimension, target in targets.items():
        named = target.withColumnRenamed("target", f"{dimension}_target")
        fitted = fitted.join(named, dimension, "left").fillna(0.0, [f"{dimension}_target"])
    current = work.save(fitted.withColumn("fitted", F.col("tokens")), "round-0")
    for done in range(ROUNDS_PER_QUERY, MAX_ROUNDS + ROUNDS_PER_QUERY, ROUNDS_PER_QUERY):
        following = current
        for _ in range(ROUNDS_PER_QUERY):
            for dimension in targets:
                total = F.sum("fitted").over(Window.partitionBy(dimension))
                scaled = F.when(total > 0, F.col("fitted") * F.col(f"{dimension}_target") / total).otherwise(0.0)
                following = following.withColumn("fitted", scaled)
        current = work.save(following, f"round-{done}")
        work.drop(f"round-{done - ROUNDS_PER_QUERY}")
        if largest_miss(current, list(targets)) <= TOLERANCE:
            break
    return current


def largest_miss(fitted: DataFrame, dimensions: list[str]) -> float:
    """The largest distance of a dimension value's fitted share from its target, relative to the target."""
    misses = [
        fitted.groupBy(dimension, F.col(f"{dimension}_target").alias("target"))
        .agg(F.sum("fitted").alias("share"))
        .filter("target > 0")
        .agg(F.max(F.abs(F.col("share") / F.col("target") - 1)).alias("miss"))
        for dimension in dimensions
    ]
    joined = misses[0]
    for more in misses[1:]:
        joined = joined.unionByName(more)
    return joined.agg(F.max("miss")).first()[0] or 0.0


def sample_to_targets(
    docs: DataFrame,
    temperature: float = TEMPERATURE,
    seed: int = 17,
    topics: dict[str, list[str]] | None = None,
    probability_column: str | None = None,
) -> DataFrame:
    """Documents of ``docs`` sampled so that source, language and topic meet tempered shares of tokens.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; all its columns
    are returned.  The sample is the largest one in which cells with
    ``UNREPEATED_SHARE`` of the tokens have no repeats.  Cells that the
    mixture raises above these hold few tokens; their documents come as
    several equal rows: the whole part of the rate as copies, the rest as a
    draw for one more.  ``probability_column``, if given, names the
    probability that a document is sampled at all.  A document's draw depends
    on its id and ``seed`` alone; rows that repeat an id share their draw.

    Null sources and languages are values of their own.  Texts without words
    have no tokens to weigh and are left out.
    """
    work = Workspace(docs.sparkSession, "mixing")
    topic = topic_of(F.coalesce("text", F.lit("")), TOPIC_PHRASES if topics is None else topics)
    keys = F.struct(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language"),
        topic.alias("topic"),
    )
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), keys.alias("cell"))
    weighed = docs.select(keys.alias("cell"), token_count(F.col("text").cast("string")).alias("tokens"))
    cells = work.save(
        weighed.filter("tokens > 0").groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens"), "cells"
    )
    fitted = fit_cells(cells, {name: tempered_targets(cells, name, temperature) for name in DIMENSIONS}, work)
    raised = fitted.select(*DIMENSIONS, "tokens", (F.col("fitted") / F.col("tokens")).alias("raised"))
    usual = raised.agg(F.percentile("raised", F.lit(UNREPEATED_SHARE), F.col("tokens").cast("long"))).first()[0] or 1.0
    rates = Workspace(docs.sparkSession, "mixing-result").save(
        raised.select(F.struct(*DIMENSIONS).alias("cell"), (F.col("raised") / usual).alias("rate")), "rates"
    )
    work.drop_all()
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")
    return (
        rows.filter(F.coalesce(F.col("row.text").cast("string").rlike(r"\S"), F.lit(False)))
        .join(rates, "cell")
        .withColumn("copies", copies.cast("int"))
        .filter("copies > 0")
        .select("row", "rate", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
        .select(
            *[F.col("row")[name].alias(name) for name in docs.columns],
            *([F.least("rate", F.lit(1.0)).alias(probability_column)] if probability_column else []),
        )
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents sampled to tempered shares of source, language and topic, with their probabilities.

    Documents of rare kinds may come as several rows.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    sampled = sample_to_targets(docs, probability_column="sampling_probability")
    return sampled.select("doc_id", "source", "lang", "sampling_probability")
