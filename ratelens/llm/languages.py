"""Language identification by fusing text with the evidence around it.

Letter trigrams give the likelihood of a text under each language.  Bayes'
rule combines it with three kinds of evidence from outside the text: the
language the markup declares, the languages of the country that the address
names, and the languages usual for the host.  Host priors are smoothed towards the
host's domain, and the domain's towards all documents, so a host with few
documents borrows from its surroundings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

# Trigrams are hashed to so many features; profiles hold one number for each and language.
FEATURES = 1 << 13
# Neighbouring trigrams share letters, so each counts as part of an observation.
INDEPENDENCE = 0.3
# Documents that a host's domain, or the whole table, adds to its own counts.
PRIOR_DOCUMENTS = 20.0
# How often the declared language or the address suffix is taken to be right.
DECLARED_TRUST = 0.8
SUFFIX_TRUST = 0.6
# A text fits no language when its trigrams are less likely than ones drawn at
# random: in logarithms, by this much each and by the second number together.
MISFIT = 1.0
LEAST_MISFIT = 20.0
# A language needs at least this posterior probability to be accepted.
MIN_PROBABILITY = 0.5

UNKNOWN = "und"

# Country suffixes of web addresses under each language that is widely written there.
LANGUAGE_SUFFIXES = {
    "ar": "ae bh dz eg iq jo kw lb ly ma om qa sa sd sy tn ye",
    "bg": "bg",
    "ca": "ad cat",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de li lu",
    "el": "cy gr",
    "en": "au ca gh ie in jm ke ng nz ph sg uk us za",
    "es": "ar bo cl co cr cu do ec es gt hn mx ni pa pe py sv uy ve",
    "et": "ee",
    "fa": "af ir",
    "fi": "fi",
    "fr": "be bf bj ca cd cg ch ci cm fr ga lu mc ml re sn tg",
    "he": "il",
    "hi": "in",
    "hr": "ba hr",
    "hu": "hu",
    "id": "id",
    "is": "is",
    "it": "ch it sm va",
    "ja": "jp",
    "ko": "kp kr",
    "lt": "lt",
    "lv": "lv",
    "nl": "be nl sr",
    "no": "no",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ro": "md ro",
    "ru": "by kz ru su",
    "sk": "sk",
    "sl": "si",
    "sr": "ba me rs",
    "sv": "ax fi se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk mo sg tw",
}


def _letter_codes() -> np.ndarray:
    """Bytes as trigram symbols: letters in lower case, everything else in ASCII as a gap."""
    codes = np.arange(256, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] += 32
    codes[: ord("A")] = 0
    codes[ord("Z") + 1 : ord("a")] = 0
    codes[ord("z") + 1 : 128] = 0
    return codes


_LETTERS = _letter_codes()


def trigram_features(text: bytes) -> np.ndarray:
    """The feature of each letter trigram of a UTF-8 text; runs of other characters count as one gap."""
    codes = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    joined = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return ((joined * np.uint32(0x9E3779B1)) >> np.uint32(19)).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Log probabilities of trigram features, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def base_language(code: Column) -> Column:
    """The language of a code without its region or script, such as ``en`` of ``en-GB``; empty without letters."""
    return F.lower(F.regexp_extract(code, "^[A-Za-z]+", 0))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Trigram profiles from all rows of ``docs``, which has ``text`` and a declared ``language``.

    Every declared language has a profile; its regional forms share one.
    Tasks count their trigrams per language and the counts are added up, so
    the driver gets at most ``FEATURES`` numbers for each language.  Rows
    without text or language add nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(), batch.column("text").cast(pa.binary())):
                found = counts.setdefault(language, np.zeros(FEATURES, np.int64))
                found += np.bincount(trigram_features(text.as_py()), minlength=FEATURES)
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                ["language", "feature", "uses"],
            )

    declared = docs.filter("text IS NOT NULL AND language IS NOT NULL").select(
        F.coalesce(F.nullif(base_language(F.col("language")), F.lit("")), "language").alias("language"), "text"
    )
    counts = declared.mapInArrow(count, "language string, feature int, uses long")
    summed = counts.groupBy("language", "feature").agg(F.sum("uses").alias("uses")).toArrow().combine_chunks()
    languages = sorted(summed.column("language").unique().to_pylist())
    place = pc.index_in(summed.column("language"), pa.array(languages, pa.string())).to_numpy()
    table = np.full((len(languages), FEATURES), 0.5)
    table[place, summed.column("feature").to_numpy()] += summed.column("uses").to_numpy()
    return Profiles(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def address_suffix(address: Column) -> Column:
    """The last label of an address's host name, such as ``fr``; null without a dot."""
    return F.lower(F.regexp_extract(host_name(address), r"\.([A-Za-z]+)$", 1))


def host_name(address: Column) -> Column:
    """The host of a web address, or the value itself where it is not one."""
    return F.regexp_replace(F.lower(address), r"^[a-z][a-z0-9+.-]*://([^/?#]*@)?([^/?#:]*).*$", "$2")


def domain_name(host: Column) -> Column:
    """The last two labels of a host name, shared by the hosts of one site."""
    return F.substring_index(host, ".", -2)


def _text_evidence(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Replace ``text`` by its log likelihoods per language, null where it has no letters or fits none."""
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(profiles.log_probabilities.T))
    others = [field for field in docs.schema if field.name != "text"]
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in others), "evidence array<double>"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found: list[np.ndarray | None] = []
            for text in batch.column("text").cast(pa.binary()):
                features = trigram_features(text.as_py() or b"")
                total = np.zeros(table.shape[1])
                for low in range(0, len(features), 1 << 16):
                    total += table[features[low : low + (1 << 16)]].sum(axis=0)
                fits = len(features) and len(total) and total.max() > -(math.log(FEATURES) + MISFIT) * len(features) - LEAST_MISFIT
                found.append(total * INDEPENDENCE if fits else None)
            columns = [batch.column(field.name) for field in others]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.float64()))], [*(field.name for field in others), "evidence"]
            )

    return docs.mapInArrow(score, schema)


def _host_priors(scored: DataFrame, languages: int) -> tuple[DataFrame, list[float]]:
    """Log share of each language among a host's documents, judged by text alone, and among all documents.

    Hosts and domains are counted in a row for each language they use.
    """
    best = (F.array_position("evidence", F.array_max("evidence")) - 1).cast("int")
    judged = scored.filter("evidence IS NOT NULL").select("host", best.alias("language"))
    uses = judged.groupBy("host", "language").agg(F.count(F.lit(1)).alias("documents")).withColumn("domain", domain_name(F.col("host")))

    def by_language(df: DataFrame, key: str) -> DataFrame:
        entries = F.map_from_entries(F.collect_list(F.struct("language", "documents")))
        return df.groupBy(key).agg(entries.alias(f"{key}_uses"), F.sum("documents").alias(f"{key}_documents"))

    overall = dict.fromkeys(range(languages), 0)
    overall |= {row["language"]: row["documents"] for row in uses.groupBy("language").agg(F.sum("documents").alias("documents")).collect()}
    shares = [(overall[k] + 1) / (sum(overall.values()) + languages) for k in range(languages)]

    def smoothed(key: str, language: Column, towards: Column) -> Column:
        found = F.coalesce(F.try_element_at(F.col(f"{key}_uses"), language), F.lit(0))
        return (found + PRIOR_DOCUMENTS * towards) / (F.col(f"{key}_documents") + PRIOR_DOCUMENTS)

    domains = by_language(uses.groupBy("domain", "language").agg(F.sum("documents").alias("documents")), "domain")
    hosts = by_language(uses, "host").withColumn("domain", domain_name(F.col("host"))).join(domains, "domain")
    prior = F.transform(
        F.array(*[F.lit(share) for share in shares]), lambda share, k: F.log(smoothed("host", k, smoothed("domain", k, share)))
    )
    return hosts.select("host", prior.alias("prior")), [math.log(share) for share in shares]


def _hint(names: Column, count: int, hinted: Column, trust: float) -> Column:
    """Log probability of a hint at some languages under each language; even where it names no known one."""
    known = F.array_intersect(hinted, names)
    right = F.log(F.lit(trust) / F.size(known))
    wrong = F.log(F.lit(1 - trust) / F.greatest(F.lit(count) - F.size(known), F.lit(1)))
    hint = F.transform(names, lambda name: F.when(F.array_contains(known, name), right).otherwise(wrong))
    return F.when(F.size(known) > 0, hint).otherwise(F.array_repeat(F.lit(0.0), count))


def suffix_languages(suffix: Column) -> Column:
    """The languages of the country that an address suffix names; null for other suffixes."""
    suffixes = sorted({suffix for found in LANGUAGE_SUFFIXES.values() for suffix in found.split()})
    table = {suffix: [language for language, found in LANGUAGE_SUFFIXES.items() if suffix in found.split()] for suffix in suffixes}
    entries = [F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for entry in table.items() for x in entry]
    return F.try_element_at(F.create_map(*entries), suffix)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Most probable language of each row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``declared`` (language code of the
    markup or metadata) and ``address`` (web address or host name).  Returns
    ``doc_id, language, probability, accepted`` with one row per input row.

    A text without letters, or one that fits no profile, is ``und`` with
    probability 0 and not accepted; other rows are accepted from
    ``MIN_PROBABILITY``.  Null or unknown declarations and addresses are no
    evidence; an address speaks for all languages of its country alike.
    Between equally probable languages the first by name wins.
    """
    languages = profiles.languages
    if not languages:
        return docs.select(
            "doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted")
        )
    work = Workspace(docs.sparkSession, "languages")
    evidence = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        base_language(F.col("declared")).alias("declared"),
        suffix_languages(address_suffix(F.col("address"))).alias("of_country"),
        host_name(F.col("address")).alias("host"),
    )
    scored = work.save(_text_evidence(evidence, profiles), "scored")
    priors, overall = _host_priors(scored, len(languages))
    names = F.array(*[F.lit(x) for x in languages])
    prior = F.coalesce("prior", F.array(*[F.lit(share) for share in overall]))
    hints = [(F.array("declared"), DECLARED_TRUST), (F.col("of_country"), SUFFIX_TRUST)]
    terms = [prior, *[_hint(names, len(languages), hinted, trust) for hinted, trust in hints]]
    total = F.col("evidence")
    for term in terms:
        total = F.zip_with(total, term, lambda x, y: x + y)
    best = F.array_max("total")
    probability = 1 / F.aggregate("total", F.lit(0.0), lambda acc, x: acc + F.exp(x - best))
    return (
        scored.join(priors, "host", "left")
        .select("doc_id", total.alias("total"))
        .select(
            "doc_id",
            F.coalesce(F.get(names, (F.array_position("total", best) - 1).cast("int")), F.lit(UNKNOWN)).alias("language"),
            F.coalesce(probability, F.lit(0.0)).alias("probability"),
        )
        .withColumn("accepted", F.col("probability") >= MIN_PROBABILITY)
    )


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    profiles = learn_profiles(docs.select("text", F.col("lang").alias("language")))
    return identify_languages(
        docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address")), profiles
    )


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, its markup, its address and its host."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    profiles = learn_profiles(docs.select("text", F.col("lang").alias("language")))
    pages = spark.read.parquet(table_path(source_dir, "pages")).select(
        F.col("page_id").alias("doc_id"),
        visible_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.col("url").alias("address"),
    )
    return identify_languages(pages, profiles).withColumnRenamed("doc_id", "page_id")
