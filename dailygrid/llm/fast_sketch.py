"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has `coordinates` places. In round i each shingle is hashed to one place and offers the
value (i, hash); a place keeps its smallest offer, so nearly all fill in the first rounds. From
round `coordinates` on, every shingle is offered to one given place per round, which guarantees
that all places fill. The share of equal places estimates the Jaccard similarity, with errors
that are at least as concentrated as those of independent MinHashes.

Documents with the same shingle set are one node from the start. Nodes that agree on a band of
places are compared on their whole sketches; those that might reach the wanted similarity form
neighbourhoods, and inside a neighbourhood links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.blocks import by_unit, paired_blocks, pairs_within
from dailygrid.llm.components import components, smallest_node
from dailygrid.llm.shingles import mix, shingle_sets, sliced
from dailygrid.llm.tables import saved
from dailygrid.llm.worker_memory import forget

COORDINATES, BAND_ROWS = 130, 5
BLOCK_ROWS, MARKS = 256, 1 << 26
_COLUMNS_AT_ONCE = 1 << 14
_EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One row of `coordinates` values for each non-empty set of 64-bit hashes."""
    sketch = np.full((len(sets), coordinates), _EMPTY, np.uint64)
    if not sets:
        return sketch
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = sketch.reshape(-1)
    for turn in range(2 * coordinates):
        hashed = mix(values + np.uint64(turn * 0x632BE59BD9B4E019 % 2**64))
        if turn < coordinates:
            place = ((hashed >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - coordinates
        offer = (hashed & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        np.minimum.at(places, owner * coordinates + place, offer)
        unfilled = (sketch == _EMPTY).any(axis=1)
        if not unfilled.any():
            break
        going = unfilled[owner]
        values, owner = values[going], owner[going]
    return sketch


def _described(words: int, coordinates: int, band_rows: int):
    """Per document: size and fingerprint of its shingle set, its short sketch and its bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in sliced(batches, "text"):
            sets = shingle_sets(batch["text"], words)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            sketch = sketches([sets[i] for i in filled], coordinates)
            bands = np.zeros((len(filled), coordinates // band_rows), np.uint64)
            for row in range(band_rows):
                bands = mix(bands + sketch[:, row::band_rows][:, : bands.shape[1]])
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            prints = np.zeros((2, len(sets)), np.int64)
            for i in filled:
                prints[:, i] = np.array([mix(sets[i]).sum(), mix(sets[i] ^ _EMPTY).sum()], np.uint64).view(np.int64)
            short, keys = [None] * len(sets), [None] * len(sets)
            for i, row, band in zip(filled, (mix(sketch) & np.uint64(255)).astype(np.uint8), bands, strict=True):
                short[i], keys[i] = row.tobytes(), band
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes), *map(pa.array, prints), pa.array(short, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_1", "print_2", "sketch", "bands"],
            )

    return describe


def _alike(least_share: float):
    """Links between documents of a unit whose sketches agree on `least_share` of the places."""

    def compare(unit: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes = unit["node"].to_numpy()
        sketch = np.stack([np.frombuffer(x, np.uint8) for x in unit["sketch"].to_pylist()])
        lefts, rights = [np.zeros(0, int)], [np.zeros(0, int)]
        left, right = pairs_within(starts)
        for at in range(0, len(left), 1 << 16):
            one, two = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
            same = (sketch[one] == sketch[two]).mean(axis=1) >= least_share
            lefts.append(one[same])
            rights.append(two[same])
        yield _links(nodes, np.concatenate(lefts), np.concatenate(rights))

    return compare


def _links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """At most one link a row that joins the rows as all the given links do."""
    smallest = smallest_node(nodes, left, right)
    joined = nodes != smallest
    return pa.RecordBatch.from_arrays([pa.array(smallest[joined]), pa.array(nodes[joined])], ["a", "b"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, exactly."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    ranks = np.cumsum(uses > 1) - 1
    column = ranks[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [at, at + _COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(column[-1]) + 1 - at)), np.float32)
        holds[owner[low:high], column[low:high] - at] = 1
        counts += holds @ holds.T
    return counts


def _confirmed(percent: int):
    """Links between documents of a unit whose shingle sets are similar enough."""

    def compare(unit: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes, packed = unit["node"].to_numpy(), unit["shingles"].to_pylist()
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            sets = [np.frombuffer(x, np.uint64) for x in packed[start:end]]
            common, sizes = shared_counts(sets), np.array([len(s) for s in sets])
            similar = np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1)
            yield _links(nodes[start:end], *np.nonzero(similar))

    return compare


def _marked(nodes: DataFrame) -> np.ndarray:
    """A bitmap of MARKS bits with the hashed places of all nodes: at most 8 MB for any input."""
    place = _place(F.col("node"))
    parts = nodes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    marks = np.zeros((MARKS // 2**15, 2**12), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _place(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(MARKS)) + 1


def _with_sets(words: int, marks: np.ndarray):
    """Shingle sets of the documents that are marked, so that others needn't be sent anywhere."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            place = whole["place"].to_numpy() - 1
            some = whole.filter(pa.array((marks[place // 8] >> (place % 8).astype(np.uint8)) & 1 == 1))
            for batch in sliced([some], "text"):
                packed = pa.array([s.tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], packed], ["node", "shingles"])

    return add


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, coordinates: int = COORDINATES, band_rows: int = BAND_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity of
    at least `percent` %. component_id is the smallest doc_id reachable over links. Documents
    without words link with nothing. Rows that share a doc_id count as one document with several
    texts. A row without doc_id belongs to the component of the documents with its shingle set,
    and is kept with a null component_id if there is none. Other columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(
        plain.mapInArrow(
            _described(words, coordinates, band_rows),
            "doc_id long, n_shingles long, print_1 long, print_2 long, sketch binary, bands array<long>",
        ),
        "sketches",
    )
    prints = ["n_shingles", "print_1", "print_2"]
    same = found.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    same = saved(same, "same_sets")
    sketched = saved(
        found.alias("f").join(same.alias("s"), [F.col(f"f.{c}") == F.col(f"s.{c}") for c in prints] + [F.col("doc_id") == F.col("node")])
        .select("node", "sketch", "bands", F.col("f.print_1").alias("print_1")).dropDuplicates(["node", "print_1"]),
        "nodes",
    )
    banded = sketched.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = saved(banded.join(shared, "band"), "shared_bands")
    similarity = percent / 100
    least_share = similarity - 6 * (similarity * (1 - similarity) / coordinates) ** 0.5
    members = paired_blocks(shared.join(sketched.select("node", "sketch"), "node"), "band", "node", block_rows)
    near = components(by_unit(members.select("unit", "node", "sketch"), _alike(least_share), "a long, b long"))

    placed = plain.where("doc_id is not null").select("doc_id", "text", _place(F.col("doc_id")).alias("place"))
    sets = placed.mapInArrow(_with_sets(words, _marked(near)), "node long, shingles binary")
    sets = saved(sets.join(near.select("node", F.col("component").alias("near")), "node"), "shingle_sets")
    members = paired_blocks(sets, "near", "node", block_rows)
    linked = by_unit(members.select("unit", "node", "shingles"), _confirmed(percent), "a long, b long", batch_rows=512)
    own = found.where("doc_id is not null and n_shingles > 0").join(same, prints).where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    joined = components(linked.union(own))
    named = found.select("doc_id", *prints).join(same.select(*prints, "node"), prints, "left")
    named = named.withColumn("node", F.coalesce("node", "doc_id"))
    component = F.coalesce("component", "node")
    return named.join(joined, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )
