"""Phrases that occur often and whose words belong together, mined for each language.

Phrases are counted over all documents by a 64-bit key, first words, then
longer phrases whose parts are frequent.  Keys travel between tasks without
their texts.  With each key goes the lowest mark of the texts that hold the
phrase, so that afterwards only those few texts need to spell it out.

What earlier steps found goes to the tasks as a filter of fixed size.  The more
phrases it holds, the more others it lets through by chance; they cost work but
change no result, since every count is of one key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.pretokens import in_parts
from ratelens.llm.shingles import mix, powers
from ratelens.llm.workspace import Workspace
from ratelens.sources.tables import table_path

SUPPORT = 100
LONGEST = 5
REPORTED = 2000
NO_LANGUAGE = "und"
# Keys travel in this many groups (a power of two), by their first bits.
GROUPS = 1 << 12
FILTER_BITS = 1 << 27
# Bytes of text counted at a time, and distinct phrases that a task holds before it sends them on.
PART_BYTES = 1 << 20
HELD_PHRASES = 1 << 21

_WORD, _GAP, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _GAP
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK
_END_OF_PIECE = re.compile(r"[.,;:!?\n\v\f\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTERS = mix(np.arange(3001, 3257, dtype=np.uint64))[_LOWER]
# Places in a word that have a factor of their own; longer words use the factors again.
_PLACES = 1 << 12
_GROUP_SHIFT = np.uint64(65 - GROUPS.bit_length())


class Batch:
    """The words of some texts, with a hash for each run of words."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        values = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
        self.languages = languages.to_pylist()
        self.data = b"\n".join([*values, b""])
        codes = np.frombuffer(self.data, np.uint8)
        kinds = _KINDS[codes]
        inside = np.flatnonzero(kinds == _WORD)
        first = np.ones(len(inside), bool)
        first[1:] = np.diff(inside) > 1
        opens = np.flatnonzero(first)
        self.starts = inside[opens]
        sizes = np.diff(np.append(opens, len(inside)))
        self.ends = self.starts + sizes
        place = np.arange(len(inside)) - np.repeat(opens, sizes)
        values_at = _LETTERS[codes[inside]] * powers(_PLACES)[0][place % _PLACES]
        self.hashes = mix(np.add.reduceat(values_at, opens)) if len(opens) else np.zeros(0, np.uint64)
        self.pieces = np.searchsorted(np.flatnonzero(kinds == _BREAK), self.starts)
        text_ends = np.cumsum([len(value) + 1 for value in values])
        self.texts = np.searchsorted(text_ends, self.starts, "right")
        numbers = {language: number for number, language in enumerate(dict.fromkeys(self.languages))}
        seeds = b"".join(blake2b(language.encode(), digest_size=8).digest() for language in numbers)
        language_of_text = np.array([numbers[language] for language in self.languages], np.int64)
        self.seeds = np.frombuffer(seeds, np.uint64)[language_of_text[self.texts]]
        # For each word a number below 128 that only the words of its text decide.
        opens = np.flatnonzero(np.diff(self.texts, prepend=-1))
        marks = mix(np.add.reduceat(self.hashes, opens)) >> np.uint64(57) if len(opens) else self.hashes
        self.marks = np.repeat(marks, np.diff(np.append(opens, len(self.texts)))).astype(np.int8)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A key for each run of ``size`` words and its language, and whether the run lies in one piece."""
        count = max(0, len(self.hashes) - size + 1)
        keys = self.seeds[:count] + np.uint64(size)
        for k in range(size):
            keys = mix(keys + self.hashes[k : k + count])
        return keys, self.pieces[:count] == self.pieces[size - 1 :]

    def text(self, first: int, size: int) -> str:
        """A run of words, lower-cased and joined by single spaces."""
        run = self.data[self.starts[first] : self.ends[first + size - 1]]
        return b" ".join(run.lower().split()).decode()


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a key in the filter."""
    last = np.uint64(FILTER_BITS - 1)
    return (keys >> np.uint64(3)) & last, (keys >> np.uint64(33)) & last


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for slots in _slots(keys):
        found &= (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def _marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Keys of phrases in texts with a mark, for the filter; ``_as_filter`` makes the same ones."""
    marks = marks.astype(np.uint64) + np.uint64(1)
    return keys ^ (marks << np.uint64(3)) ^ (marks << np.uint64(33))


def _counted(keys: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts and its lowest mark."""
    if not len(keys):
        return keys, counts, marks
    order = np.argsort(keys)
    keys = keys[order]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[opens], np.add.reduceat(counts[order], opens), np.minimum.reduceat(marks[order], opens)


def _grouped(keys: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """One row for each group of keys; equal counts and marks stand together, where they compress well."""
    groups = keys >> _GROUP_SHIFT
    order = np.argsort(groups << np.uint64(40) | np.minimum(counts, (1 << 32) - 1).astype(np.uint64) << np.uint64(8) | marks.astype(np.uint64))
    groups = groups[order].astype(np.int32)
    opens = np.flatnonzero(np.diff(groups, prepend=-1))
    offsets = pa.array(np.append(opens, len(groups)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in (keys.view(np.int64), counts, marks)]
    return pa.RecordBatch.from_arrays([pa.array(groups[opens]), *lists], ["part", "key", "f", "mark"])


def _cut(text: str) -> Iterator[str]:
    """A long text in parts that end where a phrase must end."""
    start = 0
    while len(text) - start > PART_BYTES and (found := _END_OF_PIECE.search(text, start + PART_BYTES)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    for part in in_parts(batches, PART_BYTES):
        texts = part.column("text")
        if part.num_rows > 1:
            yield Batch(part.column("lang"), texts)
        else:
            for text in _cut(texts[0].as_py() or ""):
                yield Batch(part.column("lang"), pa.array([text]))


def _frequent(docs: DataFrame, size: int, bits: np.ndarray, support: int) -> DataFrame:
    """Keys of the phrases of ``size`` words with ``support`` occurrences, their number and lowest mark.

    Both shorter phrases in such a phrase are as frequent, so they must be in
    the filter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return _grouped(*_counted(*(np.concatenate(parts) for parts in zip(*held))))

        held, waiting = [], 0
        for batch in _batches(batches):
            keys, whole = batch.runs(size)
            if size > 1:
                shorter, inside = batch.runs(size - 1)
                inside &= _held(shared.value, shorter)
                whole = whole & inside[:-1] & inside[1:]
            keys = keys[whole]
            held.append(_counted(keys, np.ones(len(keys), np.int64), batch.marks[: len(whole)][whole]))
            waiting += len(held[-1][0])
            if waiting > HELD_PHRASES:
                yield sent()
                held, waiting = [], 0
        if waiting:
            yield sent()

    groups = docs.mapInArrow(count, "part int, key array<long>, f array<long>, mark array<tinyint>").repartition("part")
    # All rows of a key are in its group, so they meet without another shuffle.
    counts = groups.select("part", F.inline(F.arrays_zip("key", "f", "mark"))).groupBy("part", "key")
    return counts.agg(F.sum("f").alias("f"), F.min("mark").alias("mark")).filter(F.col("f") >= support).drop("part")


def _as_filter(phrases: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits with the two bits of every key set, and those of every key with its mark."""
    mark = F.col("mark").cast("long") + 1
    marked = F.col("key").bitwiseXOR(F.shiftleft(mark, 3)).bitwiseXOR(F.shiftleft(mark, 33))
    slots = [F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1 for key in (F.col("key"), marked) for shift in (3, 33)]
    places = phrases.select(F.explode(F.array(*slots)).alias("slot"))
    blocks = places.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in blocks.collect():
        found[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _spelled_out(docs: DataFrame, longest: int, bits: np.ndarray) -> DataFrame:
    """The phrases that the filter holds with a mark, from texts with that mark, and each language's words as size 0 without key.

    Rows may repeat; the words of a language are in parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    fields = [("key", pa.int64()), ("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("words", pa.int64())]
    layout = pa.schema(fields)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            columns = zip(zip(*held.values()), layout)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in columns], schema=layout)

        held: dict[int | str, list] = {}
        for batch in _batches(batches):
            for text, words in zip(*np.unique(batch.texts, return_counts=True)):
                language = batch.languages[text]
                held.setdefault(language, [None, language, 0, "", 0])[4] += int(words)
            inside = np.ones(len(batch.hashes) + 1, bool)
            for size in range(1, longest + 1):
                keys, whole = batch.runs(size)
                inside = whole & inside[:-1] & inside[1:] & _held(shared.value, keys)
                at = np.flatnonzero(inside)
                at = at[_held(shared.value, _marked(keys[at], batch.marks[at]))]
                found, first = np.unique(keys[at].view(np.int64), return_index=True)
                for key, place in zip(found.tolist(), at[first].tolist()):
                    if key not in held:
                        held[key] = [key, batch.languages[batch.texts[place]], size, batch.text(place, size), 0]
            if len(held) > HELD_PHRASES // 4:
                yield sent()
                held.clear()
        if held:
            yield sent()

    return docs.mapInArrow(spell, "key long, lang string, size int, phrase string, words long")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """Every phrase of up to ``longest`` words with ``support`` occurrences or more in its language.

    ``docs`` has ``lang`` and ``text``.  Returns ``lang, size,
    phrase, f``; a row of size 0 for each language counts all its words.

    A-Z are lower-cased.  Signs that end a part of a sentence and line breaks
    end a phrase; words are what spaces and tabs separate.  Documents without
    language share the language ``und``; null and empty texts have no words.
    Each row counts, also where it repeats another.
    """
    language = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.select(language, F.col("text").cast("string").alias("text"))
    work, bits = Workspace(docs.sparkSession, "phrase-counts"), np.zeros(FILTER_BITS // 8, np.uint8)
    counts = []
    for size in range(1, longest + 1):
        counts.append(work.save(_frequent(texts, size, bits, support), f"size-{size}"))
        bits |= _as_filter(counts[-1])
    spelled = _spelled_out(texts, longest, bits).groupBy("key", "lang", "size", "phrase").agg(F.sum("words").alias("words"))
    counted = spelled.join(reduce(DataFrame.unionAll, counts).select("key", "f"), "key", "left")
    f = F.when(F.col("size") == 0, F.col("words")).otherwise(F.col("f"))
    return counted.select("lang", "size", "phrase", f.alias("f")).filter("f IS NOT NULL")


def _without_parts(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that ``percent`` of their occurrences or more find inside one longer phrase.

    Phrases between the two are at least as frequent as the longer one, so
    looking one word further is enough.
    """
    words = F.split("phrase", " ")
    parts = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    longer = phrases.filter("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.col("longer") * 100 >= F.col("a") * percent
    return phrases.join(most, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).drop("longer")


def score_phrases(frequent: DataFrame, percent: int = 100) -> DataFrame:
    """Score phrases by how much more often their words stand together than chance would have it.

    ``frequent`` is a written table of :func:`frequent_phrases`.  A phrase of
    ``a`` occurrences, cut into parts with ``l`` and ``r``, scores ``1000 * a *
    n / (l * r)``, rounded down, where ``n`` counts all words of the language.
    Its weakest cut decides, of equal ones the first.  Phrases found only
    inside a longer one are left out.  Returns ``lang, phrase, a, l, r, n,
    score``.
    """
    phrases = frequent.filter("size > 1").withColumnRenamed("f", "a")
    words, k = F.split("phrase", " "), F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = F.slice(words, F.lit(1), k), F.slice(words, k + 1, F.col("size") - k)
    cuts = cuts.withColumns({"left": F.array_join(left, " "), "right": F.array_join(right, " ")})
    cuts = cuts.select("lang", "phrase", "a", "k", "left", "right")
    parts = frequent.filter("size > 0")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    totals = frequent.filter("size = 0").select("lang", F.col("f").alias("n"))
    # Whole numbers of up to 38 digits, as these products pass 64 bits.
    wide = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"CAST(1000 * {wide('a')} AS DECIMAL(20, 0)) * {wide('n')} DIV ({wide('l')} * {wide('r')})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = _without_parts(phrases, percent).select("lang", "phrase")
    return weakest.join(kept, ["lang", "phrase"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-scoring phrases of each language, ranked."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    frequent = Workspace(spark, "phrases").save(frequent_phrases(docs), "frequent")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(frequent).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= REPORTED)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
