"""Mixing sources to target weights with fixed-length blocks and pseudorandom permutations.

The words of a source, document after document, form blocks of `block_words`. Output shards have a fixed
number of slots, and each draws how many slots every source gets: the shards' counts are multinomial
draws, given that they add up to the sources' targets. A source's slots over all shards are numbered,
and a pseudorandom permutation of its block numbers says which block a slot holds; a source that is
repeated gets another permutation for each repetition. No step depends on the order of rows, on
tasks or on how the input is split, so every run gives the same mix on any cluster.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.llm.shingles import mix, sliced
from dailygrid.llm.tables import free_name, saved
from dailygrid.llm.worker_memory import forget

BLOCK_WORDS, SHARD_SLOTS, MOST_TIMES, BUCKET_ROWS = 128, 4096, 3, 5000
WORD = r"[^\x20\x09-\x0D]+"
EXACT_SLOTS = 1_000_000_000  # numpy draws exactly from fewer than this


def targets(sizes: np.ndarray, weights: np.ndarray, most_times: float = MOST_TIMES) -> np.ndarray:
    """Shares of the total size by weight, none above `most_times` its source's size."""
    caps, result = most_times * sizes.astype(float), np.zeros(len(sizes))
    free = sizes > 0
    left = float(sizes.sum())
    while free.any():
        result[free] = left * weights[free] / weights[free].sum()
        above = free & (result > caps)
        if not above.any():
            break
        result[above] = caps[above]
        left -= caps[above].sum()
        free &= ~above
    return result


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1, chosen by `key`, applied to each index.

    Four Feistel rounds permute the next power of four; values beyond `size` go round again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result, going = index.astype(np.uint64), np.ones(len(index), bool)
    while going.any():
        left, right = result[going] >> half[going], result[going] & mask[going]
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[going] + np.uint64(turn))) & mask[going])
        result[going] = left << half[going] | right
        going = result >= size
    return result.astype(np.int64)


def _drawn(rng: np.random.Generator, have: np.ndarray, size: int) -> np.ndarray:
    """How many of `size` slots, drawn without putting back, belong to each source."""
    if have.sum() < EXACT_SLOTS:
        return rng.multivariate_hypergeometric(have, size, method="marginals")
    # Among so many slots a count is as good as normally distributed, given the counts before it.
    counts, left = np.zeros_like(have), int(have.sum())
    for source, own in enumerate(map(int, have)):
        mean = size * (own / left) if left else 0.0
        spread = math.sqrt(mean * (1 - own / left) * (left - size) / max(left - 1, 1)) if left else 0.0
        left -= own
        counts[source] = min(max(round(rng.normal(mean, spread)), size - left, 0), own, size)
        size -= int(counts[source])
    return counts


def shard_counts(slots: np.ndarray, shard: int, shards: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of a shard each source gets, and how many it got in earlier shards.

    Halving the range of shards again and again, each half draws its counts from what the range
    has. Draws depend only on the range, so all shards agree without seeing each other.
    """
    low, high, before, have = 0, shards, np.zeros(len(slots), np.int64), slots
    while high - low > 1:
        middle = (low + high) // 2
        draw = _drawn(np.random.default_rng([seed, low, high]), have, min((middle - low) * shard_slots, int(have.sum())))
        if shard < middle:
            high, have = middle, draw
        else:
            low, before, have = middle, before + draw, have - draw
    return have, before


def mixed(
    docs: DataFrame,
    weights: DataFrame,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    most_times: int = MOST_TIMES,
    seed: int = 7,
    number: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Which words a mix takes, and how it arranges them.

    `docs` has doc_id, text and source, `weights` a positive weight for each source (null is a
    source, too; sources without a weight get nothing). The list of sources passes through Spark's
    driver, documents and blocks don't. Target sizes in words add up to the size of all documents
    unless every source is at `most_times` its size.

    Returns (documents, slots). `documents` has a row for each row of `docs`: row (a number),
    doc_id, source, size, source_size, target, taken, and spans: an array of (start, words, times)
    in words. `slots` has shard, slot, row, start and words: the parts of documents in each slot,
    in order. A null text has no words. `number` names a column of `docs` with a distinct number for
    each row, which `row` then is.
    """
    spark = docs.sparkSession
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("print"),
        (F.col(number) if number else F.monotonically_increasing_id()).alias("row"),
    )
    counted = saved(counted, "sizes")
    totals = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    totals = totals.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s").orderBy(F.asc_nulls_last("source")).toPandas()
    sizes, shares = totals["source_size"].to_numpy(np.int64), totals["weight"].fillna(0).to_numpy(float)
    totals = totals.assign(target=targets(np.where(shares > 0, sizes, 0), np.maximum(shares, 1e-12), most_times), number=range(len(totals)), buckets=totals["rows"] // BUCKET_ROWS + 1)
    blocks = -(-sizes // block_words)
    slots = np.rint(totals["target"].to_numpy() * blocks / np.maximum(sizes, 1)).astype(np.int64)
    shards = max(1, -(-int(slots.sum()) // shard_slots))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts, before = shard_counts(slots, shard, shards, shard_slots, seed)
                source = np.random.default_rng([seed, shard]).permutation(np.repeat(np.arange(len(slots)), counts))
                order = np.argsort(source, kind="stable")
                turn = np.empty(len(source), np.int64)
                turn[order] = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
                turn += before[source]
                size = blocks[source]
                key = mix((source << 32 | turn // np.maximum(size, 1)).astype(np.uint64) + np.uint64(seed))
                block = permuted(turn % np.maximum(size, 1), size, key)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(source), shard)), *map(pa.array, (np.arange(len(source)), source, block))], ["shard", "slot", "number", "block"])

    held = spark.range(0, shards, 1, min(shards, 4096)).mapInArrow(drawn, "shard long, slot long, number long, block long")

    kinds = "source string, source_size long, target double, number long, buckets long"
    named = spark.createDataFrame([(None if s != s else s, *r) for s, *r in totals[["source", "source_size", "target", "number", "buckets"]].itertuples(index=False)], kinds)
    placed = counted.join(F.broadcast(named.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "print"), "buckets"))
    # Running sums in two steps, within buckets of bounded size and over buckets, so that a source may be of any size.
    sums = placed.groupBy("number", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("number", "bucket").orderBy("doc_id", "print").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(within)).join(sums, ["number", "bucket"])
    begin = F.col("bucket_start") + F.col("end") - F.col("size")
    placed = saved(placed.withColumn("begin", begin).drop("end", "print", "bucket", "buckets", "bucket_start"), "placed")

    last = F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    parts = placed.where("size > 0").select("number", "row", "begin", "size", F.explode(F.sequence(F.floor(F.col("begin") / block_words), last)).alias("block"))
    low, high = F.greatest("begin", F.col("block") * block_words), F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = parts.select("number", "block", "row", (low - F.col("begin")).alias("start"), (high - low).alias("words"))
    # Spark would guess the size of what shards draw by their number, and send all of it to every executor.
    times = held.groupBy("number", "block").agg(F.count("*").alias("times")).hint("merge")
    spans = parts.join(times, ["number", "block"]).groupBy("row").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"), F.sort_array(F.collect_list(F.struct("start", "words", "times"))).alias("spans")
    )
    documents = placed.join(spans, "row", "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "spans"
    )
    return documents, held.hint("merge").join(parts, ["number", "block"]).select("shard", "slot", "row", "start", "words")


def taken_texts(docs: DataFrame, documents: DataFrame, number: str | None = None) -> DataFrame:
    """The texts that a mix takes, as rows with the columns of `docs`.

    A document whose words are all taken once comes out whole; one that is repeated comes out
    several times, and of one that is taken in part each run of taken words is a row. Text
    between two words of a run stays as it is. Rows are found by `number` if the mix was made with it;
    otherwise doc_id has to be unique and not null in `docs`.
    """
    columns = docs.columns
    spans_name = free_name("spans", columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in sliced(batches, "text"):
            rows, texts = [], []
            for row, (text, spans) in enumerate(zip(batch["text"].to_pylist(), batch[spans_name].to_pylist(), strict=True)):
                ends = [m.span() for m in re.finditer(WORD, text)]
                for time in range(1, max(s["times"] for s in spans) + 1):
                    runs: list[list[int]] = []
                    for span in spans:
                        if span["times"] >= time:
                            if runs and runs[-1][1] == span["start"]:
                                runs[-1][1] += span["words"]
                            else:
                                runs.append([span["start"], span["start"] + span["words"]])
                    for start, end in runs:
                        rows.append(row)
                        texts.append(text[ends[start][0] if start else 0 : ends[end - 1][1] if end < len(ends) else len(text)])
            taken = batch.select([c for c in columns if c != "text"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else taken[c] for c in columns], columns)

    key = number or "doc_id"
    chosen = documents.where("taken > 0").select(F.col("row" if number else "doc_id").alias(key), F.col("spans").alias(spans_name))
    return docs.join(chosen.hint("merge"), key).select(*columns, spans_name).mapInArrow(cut, docs.schema)
