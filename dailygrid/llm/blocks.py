"""Comparing all members of a group with each other without gathering the group in one task.

A group of n rows is dealt into blocks of about `block_rows`; each pair of blocks is one unit of
work, so the largest unit holds two blocks however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, group: str, row_id: str, block_rows: int) -> DataFrame:
    """Rows of groups of two or more, once for each unit they belong to, with `unit` and `block`.

    `unit` is (group, i, j) with i <= j. A row of block k belongs to every unit with i or j equal
    to k. Two rows of one block meet in the unit (k, k) and in others; `block` lets a caller count
    a pair only where both blocks differ or the unit has a single block.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = members.join(sizes.drop("n"), group).withColumn("block", F.pmod(F.xxhash64(row_id), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return dealt.select("*", others).select(
        *members.columns, "block", F.struct(group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("unit")
    )


def visited_blocks(members: DataFrame, group: str, row_id: str, at_home: str, block_rows: int, visitor_rows: int) -> DataFrame:
    """Rows of groups, once for each unit they belong to, with `unit` and `block`: visitors meet members, but not each other.

    Members at home are dealt into blocks from 0 on, and each pair of blocks is a unit (group, i, j). Visitors
    are dealt into blocks from -1 down; each of these meets each block of members in a unit of its own.
    """
    home = F.col(at_home)
    sizes = members.groupBy(group).agg(
        F.ceil(F.count_if(home) / block_rows).alias("blocks"), F.ceil(F.count_if(~home) / visitor_rows).alias("visits"), F.count("*").alias("n")
    )
    dealt = members.join(sizes.where("n > 1 and blocks > 0").drop("n"), group)
    spread = F.xxhash64(row_id)
    block = F.when(home, F.pmod(spread, "blocks")).otherwise(-1 - F.pmod(spread, F.greatest("visits", F.lit(1))))
    first = F.when(home, -F.col("visits")).otherwise(F.lit(0)).cast("long")
    others = F.explode(F.sequence(first, F.col("blocks") - 1)).alias("other")
    return dealt.withColumn("block", block).select("*", others).select(
        *members.columns, "block", F.struct(group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("unit")
    )


def by_unit(rows: DataFrame, work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, batch_rows: int = 4096) -> DataFrame:
    """Run `work` on whole units. It gets many at once, sorted, and where each unit starts (and the end)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= batch_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                starts = unit_starts(table)
                if len(starts) > 2:
                    yield from work(table.slice(0, starts[-2]), starts[:-1])
                    table = table.slice(starts[-2])
                held, count = table.to_batches(), table.num_rows
        if count:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from work(table, unit_starts(table))

    flat = rows.withColumn("unit_key", F.xxhash64("unit")).repartition("unit_key").sortWithinPartitions("unit_key", "unit")
    return flat.mapInArrow(run, schema)


def unit_starts(table: pa.Table) -> np.ndarray:
    unit = table["unit"].combine_chunks()
    changes = np.zeros(table.num_rows, bool)
    changes[:1] = True
    for part in unit.flatten():
        values = part.to_numpy(zero_copy_only=False)
        changes[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changes), table.num_rows)


def pairs_within(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (left, right) of all pairs left < right that lie in the same unit."""
    ends = np.repeat(starts[1:], np.diff(starts))
    left = np.arange(starts[-1] if len(starts) else 0)
    partners = ends - left - 1
    first = np.repeat(np.cumsum(partners) - partners, partners)
    lefts = np.repeat(left, partners)
    return lefts, lefts + 1 + np.arange(len(lefts)) - first
