"""Approximate nearest neighbours with a permutation index.

Each vector is represented by its `prefix` nearest pivots in order. An index segment posts its
vectors in one inverted file per pivot, with the pivot's position in the vector's order. A query
reads the files of its own nearest pivots and adds up position differences (Spearman's footrule;
a pivot missing from either prefix counts as being at position `prefix`). The vectors that rank
first are reranked by Euclidean distance on the original vectors: a fixed share of the segment, and
however many more lie within a small footrule distance, as a large group of near copies does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.llm.vectors import comparable, matrix, sample, squared_distances

PIVOTS, PREFIX = 256, 96
LEAST_SEGMENT_ROWS, MOST_SEGMENT_ROWS, QUERY_ROWS = 1024, 16384, 8192


def segment_size(rows: int) -> int:
    """Rows of an index segment: growing with the root of the index, so queries go to fewer segments, and bounded."""
    return min(MOST_SEGMENT_ROWS, max(LEAST_SEGMENT_ROWS, round(8 * rows**0.5)))


def spread_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` of the rows, leaving out near copies of earlier ones, which would order nothing."""
    apart = squared_distances(rows, rows)
    least, kept = np.median(apart) / 4, []
    for row in range(len(rows)):
        if len(kept) < count and (not kept or apart[row, kept].min() > least):
            kept.append(row)
    return rows[kept or slice(0, count)]


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(squared_distances(rows, pivots), axis=1, kind="stable")[:, :prefix]


def footrule_distances(index: np.ndarray, queries: np.ndarray, pivots: int) -> Iterator[np.ndarray]:
    """For each query, the footrule distance of every index row, from 0 (same order) to 1 (no shared pivot)."""
    prefix = max(1, index.shape[1])
    order = np.argsort(index.ravel(), kind="stable")
    files = np.searchsorted(index.ravel()[order], np.arange(pivots + 1))
    posted_row, posted_place = order // prefix, order % prefix
    for query in queries:
        # Without a shared pivot both prefixes are counted in full; each shared pivot lowers that.
        saving = np.zeros(len(index), np.int64)
        for place, pivot in enumerate(query):
            posts = slice(files[pivot], files[pivot + 1])
            places = posted_place[posts]
            saving[posted_row[posts]] += 2 * prefix - place - places - np.abs(place - places)
        yield 1 - saving / (prefix * (prefix + 1))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    pivots: int = PIVOTS,
    prefix: int = PREFIX,
    rerank_share: float = 0.15,
    rerank_within: float = 0.4,
    segment_rows: int | None = None,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id and score: the `k` nearest vectors found for each query.

    Both tables have `vec_id` and `embedding`; a query never finds its own vec_id. Ties go to the
    smaller vec_id. Vectors that are null, zero, not finite or of an unusual length, and rows
    without vec_id, take no part; repeated rows count once. The pivots come from a
    sample of at most 8 * `pivots` vectors picked by hash; every vector is indexed. Each segment
    meets each block of `query_rows` queries in one task; `segment_rows` defaults to `segment_size`.
    """
    rows = comparable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")).distinct()
    asked = comparable(queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")).distinct()
    centres = spread_pivots(sample(rows, "vec_id", 8 * pivots), pivots)
    indexed = rows.count()
    segment_rows = segment_rows or segment_size(indexed)
    segments, blocks = -(-indexed // segment_rows) or 1, -(-asked.count() // query_rows) or 1

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["is_query"].to_numpy()
        ids, values = group["vec_id"].to_numpy(), matrix(group["embedding"].combine_chunks())
        order = np.argsort(ids[~asks], kind="stable")
        own_ids, own, query_ids, query = ids[~asks][order], values[~asks][order], ids[asks], values[asks]
        found: list[tuple[np.ndarray, ...]] = []
        if len(own) and len(query) and own.shape[1] == query.shape[1]:
            near = nearest_pivots(own, centres, prefix), nearest_pivots(query, centres, prefix)
            most = max(4 * k, int(rerank_share * segment_rows)) + 1
            for query_id, vector, apart in zip(query_ids, query, footrule_distances(*near, len(centres)), strict=True):
                picked = np.argsort(apart, kind="stable")[: max(most, int((apart <= rerank_within).sum()))]
                picked = np.sort(picked[own_ids[picked] != query_id])
                distance = np.sqrt(((own[picked] - vector) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                found.append((np.full(len(best), query_id), own_ids[picked[best]], distance[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    block, segment = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(segments))
    index = rows.select("*", F.lit(False).alias("is_query"), segment.alias("segment"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = asked.select("*", F.lit(True).alias("is_query"), F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), block.alias("block"))
    found = index.union(sent).groupBy("segment", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
