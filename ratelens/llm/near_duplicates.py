"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles.  Each of several independent trees
branches the documents by minwise tokens: documents that agree in the chosen
tokens stay together, which similar ones do with a probability equal to
their similarity per level.  A node small enough is compared exhaustively; a
crowded one branches again by the next token.  Links are confirmed on the
full shingle sets, and linked documents form components.  Nodes that no
token divides form crowds, whose documents are all compared unless they are
linked already.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.hot_keys import join_key_facts
from ratelens.llm.shingles import minwise_tokens, shingle_set
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

# Independent trees, and the most levels one of them branches.
TREES = 16
LEVELS = 8
# A node with at most so many documents is compared exhaustively.
NODE_DOCUMENTS = 512
# Tokens kept as single bytes to estimate similarities within a node; pairs
# are left out only when so many standard deviations under the threshold.
DEVIATIONS = 4.0

_SKETCHES = "doc_id long, n_shingles long, digest binary, tokens array<int>, sketch binary"


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``(doc_id, text)``: set size, digest of the set, minwise tokens and their low bytes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, tokens, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py() or b"", words)
                found = minwise_tokens(shingles, TREES * LEVELS)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                tokens.append(found.view(np.int32))
                sketches.append(found.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(tokens, pa.list_(pa.int32())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "tokens", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, _SKETCHES)


def _branch(distinct: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``(node, doc_id)`` of the tree nodes with 2 to ``NODE_DOCUMENTS`` documents, and of those crowded to the last."""
    tree_tokens = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(tree, F.get("tokens", tree * LEVELS))
    )
    frontier = distinct.select("doc_id", F.posexplode(tree_tokens).alias("tree", "node"))
    small = []
    for level in range(1, LEVELS + 1):
        counts = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
        counts = work.save(counts, f"members-{level}")
        nodes = work.save(join_key_facts(frontier, counts, "node", "members", spread_by="doc_id"), f"level-{level}")
        small.append(nodes.filter(F.col("members") <= NODE_DOCUMENTS).select("node", "doc_id"))
        crowded = nodes.filter(F.col("members") > NODE_DOCUMENTS)
        if level == LEVELS or crowded.isEmpty():
            break
        frontier = crowded.join(distinct.select("doc_id", "tokens"), "doc_id").select(
            "doc_id", "tree", F.xxhash64("node", F.get("tokens", F.col("tree") * LEVELS + level)).alias("node")
        )
    joined = small[0]
    for more in small[1:]:
        joined = joined.unionByName(more)
    return joined, crowded.select("node", "doc_id")


def _crowds(crowded: DataFrame, work: Workspace) -> DataFrame:
    """``(doc_id, crowd, nodes)``: crowded nodes that share documents are one crowd; ``nodes`` counts a document's."""
    least = crowded.groupBy("node").agg(F.min("doc_id").alias("other"))
    passes = Workspace(work.spark, "near-duplicates-crowds")
    crowds = connected_components(crowded.join(least, "node").select(F.col("doc_id").alias("node"), "other"), passes)
    nodes = crowded.groupBy("doc_id").agg(F.count(F.lit(1)).alias("nodes"))
    found = crowds.select(F.col("node").alias("doc_id"), F.col("component").alias("crowd")).join(nodes, "doc_id")
    saved = work.save(found, "crowds")
    passes.drop_all()
    return saved


def _centred_blocks(crowds: DataFrame) -> DataFrame:
    """``(node, doc_id)`` of blocks that divide each crowd, with its central document in all of them.

    The text that others were edited from agrees with most of them, so it
    stays in a crowded node in more trees than they do.  Through it most of
    a crowd is linked at once.
    """
    centre = F.max_by("doc_id", F.struct("nodes", -F.col("doc_id"))).alias("centre")
    facts = crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) * 2 / NODE_DOCUMENTS).alias("blocks"), centre)
    dealt = crowds.join(facts, "crowd").select(
        F.xxhash64("crowd", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias("node"), "doc_id"
    )
    everywhere = facts.select(
        F.col("centre").alias("doc_id"), "crowd", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    ).select(F.xxhash64("crowd", "block").alias("node"), "doc_id")
    return dealt.unionByName(everywhere).distinct()


def _links_across(crowds: DataFrame, components: DataFrame, docs: DataFrame, words: int, percent: int, work: Workspace) -> DataFrame:
    """Edges between components of the same crowd, found by comparing all their documents on full shingle sets.

    A large component has blocks of its own, which are not compared with
    each other; documents of the others share blocks.  Each pair of blocks
    is compared by itself, so a crowd's work is spread over many tasks.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    placed = crowds.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("crowd", "doc_id", component)
    sizes = placed.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("size"))
    divided = sizes.groupBy("crowd").agg(F.count(F.lit(1)).alias("parts")).filter("parts > 1").select("crowd")
    shared = F.col("size") * 4 < NODE_DOCUMENTS
    homes = work.save(
        sizes.join(divided, "crowd").select(
            "crowd", "component", "size", shared.alias("shared"), F.when(shared, F.col("crowd")).otherwise(F.col("component")).alias("home")
        ),
        "homes",
    )
    counts = homes.groupBy("crowd", "shared", "home").agg(F.ceil(F.sum("size") * 2 / NODE_DOCUMENTS).alias("blocks"))
    counts = work.save(counts, "blocks")
    block = F.xxhash64("crowd", "shared", "home", "part").alias("block")
    blocks = counts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    one = blocks.select("crowd", "shared", "home", block)
    other = one.select("crowd", *[F.col(name).alias(f"other_{name}") for name in ("shared", "home", "block")])
    pairs = one.join(other, "crowd").filter(
        "block <= other_block AND (shared OR other_shared OR home <> other_home)"
    )
    ends = pairs.select(
        F.xxhash64("block", "other_block").alias("pair"),
        F.explode(F.array_distinct(F.array("block", "other_block"))).alias("block"),
    )
    dealt = (
        placed.join(homes.drop("size"), ["crowd", "component"])
        .join(counts, ["crowd", "shared", "home"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .select("doc_id", "component", block)
    )
    rows = dealt.join(docs, "doc_id").select("block", F.struct(F.col("component").alias("doc_id"), "text").alias("member"))
    gathered = rows.join(ends, "block").groupBy("pair").agg(F.collect_list("member").alias("members"))
    return work.save(_confirmed_links(gathered, words, percent).distinct(), "links-across")


def _spread(labels: np.ndarray, at: int, others: np.ndarray) -> None:
    """Give ``at``, ``others`` and all that share a label with them their smallest label."""
    if len(others):
        joined = np.unique(np.append(labels[others], labels[at]))
        labels[np.isin(labels, joined)] = joined[0]


def _members(labels: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(labels, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(group) > 1:
            yield group


def _candidate_groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """Groups of documents whose sketches connect them, found by comparing each node exhaustively."""
    width = TREES * LEVELS
    least = width * similarity - DEVIATIONS * math.sqrt(width * similarity * (1 - similarity))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = []
            for members in batch.column("members"):
                ids = np.array([x["doc_id"].as_py() for x in members.values])
                sketches = np.frombuffer(b"".join(x["sketch"].as_py() for x in members.values), np.uint8)
                sketches = sketches.reshape(-1, width)
                labels = np.arange(len(ids))
                for at in range(len(ids) - 1):
                    alike = np.count_nonzero(sketches[at + 1 :] == sketches[at], axis=1)
                    _spread(labels, at, np.flatnonzero(alike >= least) + at + 1)
                groups.extend(np.unique(ids[group]) for group in _members(labels))
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.list_(pa.int64()))], ["members"])

    gathered = nodes.groupBy("node").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    return gathered.select("members").mapInArrow(compare, "members array<long>").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of sets joined by ``100 * intersection >= percent * union``, counted exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        marks = np.zeros((len(sets), width), np.float32)
        marks[owner[low:high], column[low:high] - start] = 1
        common += marks @ marks.T
    union = sizes[:, None] + sizes - common
    linked = (100 * common >= percent * union) & (common > 0)
    labels = np.arange(len(sets))
    for at in range(len(sets) - 1):
        _spread(labels, at, np.flatnonzero(linked[at, at + 1 :]) + at + 1)
    return labels


def _with_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents of each group as ``members``, with their texts."""
    rows = groups.select(F.xxhash64("members").alias("group"), F.explode("members").alias("doc_id"))
    return rows.join(docs, "doc_id").groupBy("group").agg(F.collect_list(F.struct("doc_id", "text")).alias("members"))


def _confirmed_links(gathered: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``(node, other)`` that join the ids of ``members`` linked on their full shingle sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, others = [], []
            for members in batch.column("members"):
                ids = np.array([x["doc_id"].as_py() for x in members.values])
                sets = [shingle_set(x["text"].as_py().encode(), words) for x in members.values]
                for group in _members(linked_sets(sets, percent)):
                    linked = np.unique(ids[group])
                    nodes.extend(linked[1:].tolist())
                    others.extend([int(linked[0])] * (len(linked) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(others, pa.int64())], ["node", "other"]
            )

    return gathered.select("members").mapInArrow(confirm, "node long, other long")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Near-duplicate component of every document of ``docs``.

    Returns ``doc_id, n_shingles, component_id, kept`` with one row per input
    row.  Two documents are linked when their sets of shingles of ``words``
    words have ``100 * intersection >= percent * union``; the component id is
    the smallest id that links reach, and ``kept`` marks the document with
    that id.

    Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing.  Documents with equal sets are one to the join.
    Rows without an id are kept and linked with nothing.  Rows that repeat an
    id and its text get the same component; where the texts differ, one of
    them takes part in the join.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = work.save(sketch_documents(texts, words), "sketches")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = work.save(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "classes")
    first = classes.select(F.col("first_id").alias("doc_id"), "digest")
    distinct = work.save(
        filled.join(first, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "tokens", "sketch"),
        "distinct",
    )
    nodes, crowded = _branch(distinct, work)
    crowds = None if crowded.isEmpty() else _crowds(crowded, work)
    if crowds:
        nodes = nodes.unionByName(_centred_blocks(crowds))
    groups = work.save(_candidate_groups(nodes.join(distinct.select("doc_id", "sketch"), "doc_id"), percent / 100), "groups")
    filled_texts = texts.filter("text IS NOT NULL")
    links = work.save(_confirmed_links(_with_texts(groups, filled_texts), words, percent), "links")
    components = connected_components(links, work)
    if crowds:
        across = _links_across(crowds, components, filled_texts, words, percent, work)
        if not across.isEmpty():
            components = connected_components(links.unionByName(across), Workspace(spark, "near-duplicates-joined"))
    of_first = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    labelled = (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(of_first, "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")))
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
    result = Workspace(spark, "near-duplicates-result").save(labelled, "components")
    work.drop_all()
    return result


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table on shingles of three words at 85 %."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")), words=3, percent=85)
