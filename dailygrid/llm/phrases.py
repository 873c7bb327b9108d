"""Phrases whose words occur together more often than apart, for each language.

Frequent phrases are found in two passes over whole texts. The first gathers Misra-Gries summaries of
all phrases by hash partition: a partition keeps more counters than its phrases' mass divided by the
least count, so that no frequent phrase can lose its counter. The second pass counts what is left
exactly, by its words. Only a filter of bounded size passes from one to the other: one bit for each
hash range. A phrase that it lets through without need is counted, found to be rare and dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dailygrid.llm.shingles import mix, sliced
from dailygrid.llm.tables import saved

LEAST_COUNT, MOST_WORDS, INSIDE_PERCENT, RANKS = 10, 3, 50, 2000
UNKNOWN = "und"
TEXT_BYTES, MOST_PARTS, MOST_FILTER_BITS = 1 << 23, 1 << 18, 1 << 28
WORDS_AT_ONCE, MERGED_AT_ONCE = 1 << 20, 1 << 20
_END = b"\xff"  # never part of a UTF-8 text
_BYTES = bytes(
    0xFF if c in b".,;:!?\x0a\x0b\x0c\x0d" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, with _END wherever a piece of text ends."""
    return text.translate(_BYTES).replace(_END, b" \xff ").split()


class Texts:
    """Many texts of one language as word numbers; 0 ends a piece."""

    def __init__(self, lang: str):
        self.lang, self.numbers, self.streams, self.size = lang, defaultdict(count().__next__), [], 0
        self.numbers[_END]

    def add(self, text: bytes) -> None:
        words = [*words_of(text), _END]
        self.streams.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def phrases(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words: that number, all word numbers, where phrases start, and their hashes."""
        stream, seed = np.concatenate(self.streams), xxh3_64_intdigest(self.lang)
        own = np.array([xxh3_64_intdigest(word, seed) for word in self.numbers], np.uint64)[stream]
        start, hashes = np.flatnonzero(stream), None
        for words in range(1, most_words + 1):
            if words > 1:
                inside = stream[start + words - 1] != 0  # the last piece ends with a 0, so this stays within bounds
                start, hashes = start[inside], hashes[inside]
            hashes = mix((np.uint64(0) if hashes is None else hashes) + own[start + words - 1])
            yield words, stream, start, hashes


def _gathered(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[Texts]:
    """Texts by language, about `at_once` words at a time."""
    held: dict[str, Texts] = {}
    for batch in sliced(batches, "text"):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            held.setdefault(lang, Texts(lang)).add(text)
        if sum(texts.size for texts in held.values()) > at_once:
            yield from held.values()
            held.clear()
    yield from held.values()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, rising, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


class Summary:
    """A Misra-Gries summary that merges others: with n counters, a key loses less than mass / n."""

    def __init__(self, counters: int):
        self.counters, self.lost = counters, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(MERGED_AT_ONCE, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        parts = [(self.keys, self.counts), *self.waiting]
        self.keys, self.counts = summed(*map(np.concatenate, zip(*parts, strict=True)))
        self.waiting = []
        if len(self.keys) > self.counters:
            taken = np.partition(self.counts, -self.counters - 1)[-self.counters - 1]
            left = self.counts > taken
            self.keys, self.counts = self.keys[left], self.counts[left] - taken
            self.lost += int(taken)

    def frequent(self, least: int) -> np.ndarray:
        """All keys whose true count can be `least` or more."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def frequent_filter(spark: SparkSession, texts: DataFrame, least_count: int, most_words: int) -> tuple[int, int, np.ndarray]:
    """Which hashes may belong to frequent phrases: bits for the partition, bits in all, and the filter."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(size // TEXT_BYTES, MOST_PARTS - 1).bit_length()
    filter_bits = min(MOST_FILTER_BITS.bit_length() - 1, part_bits + 22)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _gathered(batches, WORDS_AT_ONCE):
            hashes = np.concatenate([h for *_, h in some.phrases(most_words)]) >> np.uint64(32 - part_bits)
            keys, counts = np.unique(hashes, return_counts=True)
            if not len(keys):
                continue
            part, at = np.unique(keys >> np.uint64(32), return_index=True)
            ends = [*at[1:], len(keys)]
            keys, counts = keys.astype("<u4"), counts.astype("<u4")
            mass = [int(counts[a:b].sum(dtype=np.int64)) for a, b in zip(at, ends, strict=True)]
            blobs = [pa.array([v[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()) for v in (keys, counts)]
            for columns in ([pa.array(mass), pa.nulls(len(part), pa.binary()), pa.nulls(len(part), pa.binary())], [pa.nulls(len(part), pa.int64()), *blobs]):
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), *columns], ["part", "mass", "keys", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def bits() -> pa.RecordBatch:
            found = np.zeros(1 << (filter_bits - part_bits), bool)
            found[summary.frequent(least_count) >> np.uint32(32 - filter_bits + part_bits)] = True
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(found).tobytes()], pa.binary())], ["part", "bits"])

        # A partition's masses come first, so its number of counters is known when the summaries arrive.
        for batch in batches:
            for row in range(batch.num_rows):
                own, more, keys, counts = (column[row].as_py() for column in batch.columns)
                if own != part:
                    if summary:
                        yield bits()
                    part, mass, summary = own, 0, None
                if more is not None:
                    mass += more
                    continue
                summary = summary or Summary(mass // least_count + 1)
                summary.add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64))
        if summary:
            yield bits()

    rows = texts.mapInArrow(summaries, "part long, mass long, keys binary, counts binary")
    rows = rows.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    slices = {row["part"]: row["bits"] for row in rows.mapInArrow(merged, "part long, bits binary").collect()}
    none = bytes(1 << (filter_bits - part_bits - 3))
    return part_bits, filter_bits, np.frombuffer(b"".join(slices.get(part, none) for part in range(1 << part_bits)), np.uint8)


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """lang, words, phrase and n for all phrases of up to `most_words` words that occur `least_count` times.

    Rows with 0 words hold a language's number of words in all. Overlapping occurrences count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").cast("binary").alias("text")).where("text is not null")
    _, filter_bits, found = frequent_filter(spark, texts, least_count, most_words)
    shared = spark.sparkContext.broadcast(found)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for some in _gathered(batches, WORDS_AT_ONCE):
            names = list(some.numbers)
            for words, stream, start, hashes in some.phrases(most_words):
                if words == 1:
                    yield _rows(some.lang, 0, [b""], [len(start)])
                place = hashes >> np.uint64(64 - filter_bits)
                start = start[(bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1]
                key = stream[start]
                for more in range(1, words):
                    # Distinct beginnings are numbered anew, so a key always holds two numbers.
                    key = (np.unique(key, return_inverse=True)[1] if more > 1 else key) << 32 | stream[start + more]
                _, first, uses = np.unique(key, return_index=True, return_counts=True)
                columns = [stream[start[first] + more].tolist() for more in range(words)]
                yield _rows(some.lang, words, [b" ".join([names[n] for n in phrase]) for phrase in zip(*columns, strict=True)], uses)

    rows = texts.mapInArrow(counted, "lang string, words int, phrase binary, n long")
    sums = rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | (F.col("words") == 0))
    return sums.withColumn("phrase", F.col("phrase").cast("string"))


def _rows(lang: str, words: int, phrases: list[bytes], uses: list[int] | np.ndarray) -> pa.RecordBatch:
    fixed = [pa.array([lang] * len(phrases), pa.string()), pa.array([words] * len(phrases), pa.int32())]
    return pa.RecordBatch.from_arrays([*fixed, pa.array(phrases, pa.binary()), pa.array(uses, pa.int64())], ["lang", "words", "phrase", "n"])


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, inside_percent: int = INSIDE_PERCENT, ranks: int = RANKS) -> DataFrame:
    """Each language's best phrases of two or more words: lang, rank, phrase, a, l, r, n and score.

    `docs` has text and lang; a null text is empty and a null language is `und`. Words are separated by
    spaces and tabs, and phrases don't reach across line ends or any of .,;:!? in a text. A phrase that
    occurs a times and is cut into parts that occur l and r times scores 1,000,000 * a * a / (l * r),
    rounded down; its worst cut counts, the first of equal ones. Phrases that mostly occur inside one
    longer phrase (`inside_percent` of their uses) are left out. n is the language's number of words.

    A repeated row counts again. An empty table, or one without frequent phrases, gives no rows.
    """
    counts = saved(phrase_counts(docs, least_count, most_words), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(start: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice(words, start, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("words") - F.col("k")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"), left * right)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: part(at, size))))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= ranks)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
