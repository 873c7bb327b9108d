"""How far the sources of a language differ in their words, and which words set each source apart.

A term is a run of letters: ASCII letters, with A-Z lower-cased, and all characters beyond ASCII. A
language keeps the terms that enough of its documents use. Every source's share of each kept term,
smoothed and in billionths, is compared with that of the other sources and of the whole language:
shares p and q differ by (p - q)^2 / (p + q), rounded down. All arithmetic is exact.

Terms that are used equally often in a source and equally often in its language differ equally. So
terms are counted in cells of (uses in the source, uses in the language), and each cell is valued and
ranked once. Only cells that can reach the ranks asked for are expanded into their terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.llm.shingles import sliced
from dailygrid.llm.tables import saved

LEAST_DOCUMENTS, RANKS = 10, 10
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
AT_ONCE = 400_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of every term in each group, summed over many texts before they are sent."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in held.items():
            fixed = [pa.array([name] * len(uses), pa.string()) for name in (lang, source)]
            columns = [pa.array(uses, pa.binary()), pa.array(uses.values(), pa.int64()), pa.array([documents[t] for t in uses], pa.int64())]
            yield pa.RecordBatch.from_arrays([*fixed, *columns], ["lang", "source", "term", "uses", "documents"])
        held.clear()

    for batch in sliced(batches, "text"):
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = TERM.findall(text.lower())  # bytes: only A-Z change
            uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
            uses.update(terms)
            documents.update(set(terms))
        if sum(len(uses) for uses, _ in held.values()) > AT_ONCE:
            yield from sums()
    yield from sums()


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term, total (uses in the language) and used: an array of (source, uses).

    Only terms that `least_documents` of the language's documents use are kept.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    counts = rows.mapInArrow(_counted, "lang string, source string, term binary, uses long, documents long")
    # One shuffle by language and term serves both sums.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("total"), F.collect_list(F.struct("source", "uses")).alias("used"))
    return terms.where(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "total", "used")


def share(uses: Column, size: Column) -> Column:
    """A smoothed share in billionths, 1 at least. `size` is the sum of uses plus two for each kept term."""
    exact = (uses + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", exact, size.cast("decimal(20,0)")) + 1


def shares(uses: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same for arrays: long division in steps of a thousand, as products could pass 64 bits."""
    left, result = uses + 2, np.zeros_like(uses)
    for _ in range(3):
        left = left * 1000
        result, left = result * 1000 + left // size, left % size
    return result + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language the differences of all its sources, as sums over the terms of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            sizes = np.array(rows["sizes"][0].as_py(), np.int64)
            uses = rows["uses"].flatten().to_numpy().reshape(-1, len(sizes))
            for some in np.array_split(uses, len(uses) * len(sizes) // 1_000_000 + 1):
                p = shares(some, sizes)
                found = sums.setdefault(lang, np.zeros((len(sizes), len(sizes)), np.int64))
                for place in range(len(sizes)):
                    own = p[:, place : place + 1]
                    found[place] += ((p - own) ** 2 // (p + own)).sum(0)
    for lang, found in sums.items():
        one, other = np.indices(found.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * found.size, pa.string()), *map(pa.array, (one, other, found.ravel()))], ["lang", "one", "other", "value"])


def audited(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """lang, source, part, item, value and rank; `docs` has text, lang and source, null being ''.

    Part `pair` ranks the other sources of the language by how far they differ from the source. Part
    `term` ranks the terms that the source uses more than its language does, down to `ranks`. Greater
    values come first, equal ones in the order of their UTF-8 bytes. A repeated row is one more
    document; a group without kept terms has pairs, but no terms; an empty table gives no rows.
    """
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    terms = saved(kept_terms(docs, least_documents), "kept-terms")
    uses = terms.select("lang", "term", "total", F.inline("used"))
    langs = terms.groupBy("lang").agg((F.sum("total") + 2 * F.count("*")).alias("lang_size"), (2 * F.count("*")).alias("added"))
    sizes = groups.join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("own")), ["lang", "source"], "left").join(langs, "lang", "left")
    sizes = saved(sizes.select("lang", "source", "lang_size", (F.coalesce("own", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("size")), "source-sizes")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    cells = uses.groupBy("lang", "source", "uses", "total").agg(F.count("*").alias("terms")).join(sizes, ["lang", "source"])
    cells = cells.withColumn("p", share(F.col("uses"), F.col("size"))).withColumn("q", share(F.col("total"), F.col("lang_size"))).where("p > q")
    cells = saved(cells.select("lang", "source", "uses", "total", "terms", F.expr("(p - q) * (p - q) div (p + q)").alias("value")), "cells")
    # Each value stands for one term at least, so the best `ranks` values are enough to start from.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= ranks)
    before = F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < ranks).select("lang", "source", "value")
    chosen = cells.join(values, ["lang", "source", "value"]).select("lang", "source", "uses", "total", "value")
    ranked = best.orderBy(F.desc("value"), "item")
    top = uses.join(chosen, ["lang", "source", "uses", "total"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    top = top.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= ranks)

    # The sources of a language in one order, with their sizes; terms line up their uses with it.
    order = sizes.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"))
    lined_up = terms.withColumn("used", F.map_from_entries("used")).join(order, "lang")
    lined_up = lined_up.select("lang", F.transform("sources", lambda s: F.coalesce(F.try_element_at("used", s["source"]), F.lit(0))).alias("uses"), F.col("sources.size").alias("sizes"))
    sums = lined_up.mapInArrow(_pair_sums, "lang string, one long, other long, value long").groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    numbered = order.select("lang", F.posexplode("sources.source").alias("one", "source"))
    pairs = numbered.join(numbered.toDF("lang", "other", "item"), "lang").where("one <> other").join(sums, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(top)
