"""From crawled documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, source_dir)`` that works on all
documents its predecessor kept.  ``docs`` has the columns of the documents
table: ``doc_id, text, lang, source, n_chars``, and whatever others the input
has.  Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import bpe
from ratelens.llm.languages import identify_languages, learn_profiles
from ratelens.llm.mixing import sample_to_targets
from ratelens.llm.near_duplicates import near_duplicates
from ratelens.llm.substring_dedup import remove_repeated_passages
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as null, empty and letterless texts.

    Languages are learnt from the documents' own declared languages.  Rows
    without ``doc_id`` cannot be judged and stay.
    """
    profiles = learn_profiles(docs.select("text", F.col("lang").alias("language")))
    evidence = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address"))
    rejected = identify_languages(evidence, profiles).filter("NOT accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are linked when their five-word shingles agree by 80 % or more.
    Of rows that repeat an id one stays; rows without an id all stay.
    """
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents left without text go.

    ``n_chars`` is brought up to date.
    """
    cut = remove_repeated_passages(docs).filter(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares; rare ones may repeat."""
    return sample_to_targets(docs)


def encode_for_training(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return bpe.encode_documents(docs, ranks)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("mixing to target shares", mix_to_targets),
    ("byte-level BPE", encode_for_training),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result for the next one."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    work = Workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, source_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
