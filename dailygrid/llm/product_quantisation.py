"""Near-duplicate embeddings with coarse lists, product-quantised residuals and exact reranking.

Unit vectors lie in the list of their nearest coarse centre; the rest is stored as one code for
each subspace. A vector also visits other lists whose border it is close to. Inside a list,
distances to the coded vectors come from lookup tables. A coded vector is off by a known error,
so a pair is only dropped when no pair within the wanted distance could look that far apart; all
others are compared by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.blocks import by_unit, visited_blocks
from dailygrid.llm.components import components, smallest_node
from dailygrid.llm.tables import saved
from dailygrid.llm.vectors import comparable, k_means, matrix, sample, squared_distances

SAMPLE_ROWS, SUBSPACES, CODES = 8192, 8, 64
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 16


class Quantiser:
    """Coarse centres and residual codebooks, fitted on a bounded sample of unit vectors."""

    def __init__(self, rows: np.ndarray, lists: int, subspaces: int = SUBSPACES, codes: int = CODES):
        self.centres = k_means(rows, lists)
        residuals = rows - self.centres[squared_distances(rows, self.centres).argmin(1)]
        self.parts = np.array_split(np.arange(rows.shape[1]), min(subspaces, rows.shape[1]))
        self.books = [k_means(residuals[:, part], codes) for part in self.parts]

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        nearest = [squared_distances(residuals[:, p], book).argmin(1) for p, book in zip(self.parts, self.books, strict=True)]
        return np.stack(nearest, 1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], 1)

    def looked_up(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances from each coded vector (row) to each residual (column), by adding up table entries."""
        total = np.zeros((len(codes), len(residuals)), np.float32)
        for i, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            total += squared_distances(book, residuals[:, part]).astype(np.float32)[codes[:, i]]
        return total


def _listed(quantiser: Quantiser, margin: float):
    """Each vector at home in its list, and once for each list of lower number that it visits."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                rows = matrix(batch["embedding"])
                rows = rows / np.linalg.norm(rows, axis=1)[:, None]
                far = squared_distances(rows, quantiser.centres)
                home = far.argmin(1)
                apart = np.sqrt(squared_distances(quantiser.centres, quantiser.centres))[home]
                to_border = (far - far.min(1)[:, None]) / np.maximum(2 * apart, 1e-9)
                lists = np.arange(len(quantiser.centres))
                row, place = np.nonzero((lists == home[:, None]) | (to_border <= margin) & (lists < home[:, None]))
                codes = quantiser.encode(rows - quantiser.centres[home])
                names = ["node", "label", "copies", "embedding"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n].take(pa.array(row)) for n in names), pa.array(place), pa.array(place == home[row]), pa.array([codes[r].tobytes() for r in row], pa.binary())],
                    [*names, "list", "at_home", "codes"],
                )

    return assign


def _linked(quantiser: Quantiser, similarity: float):
    """For each unit: how many vectors each row links with, and links that join what is linked."""
    radius = np.sqrt(max(0.0, 2 - 2 * similarity))

    def compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            unit = table.slice(start, end - start)
            nodes, copies, block = (unit[c].to_numpy() for c in ("node", "copies", "block"))
            ends = unit["unit"][0].as_py()
            coded = np.flatnonzero(block == ends["j"])
            others = coded if ends["i"] == ends["j"] else np.flatnonzero(block == ends["i"])
            if not len(coded) or not len(others):
                continue
            vectors = matrix(unit["embedding"].combine_chunks())
            norms = np.linalg.norm(vectors, axis=1)
            residuals = vectors / norms[:, None] - quantiser.centres[unit["list"][0].as_py()]
            codes = np.frombuffer(b"".join(unit["codes"].take(coded).to_pylist()), np.uint8).reshape(len(coded), -1)
            error = np.linalg.norm(residuals[coded] - quantiser.decode(codes), axis=1)
            # The slack covers what single precision rounds off in the tables.
            right, left = np.nonzero(quantiser.looked_up(residuals[others], codes) <= ((radius + error + 1e-4) ** 2)[:, None])
            left, right = others[left], coded[right]
            if coded is others:
                left, right = left[left < right], right[left < right]
            linked = np.zeros(len(left), bool)
            for at in range(0, len(left), PAIRS_AT_ONCE):
                a, b = left[at : at + PAIRS_AT_ONCE], right[at : at + PAIRS_AT_ONCE]
                # numpy's sum of products in doubles on the vectors as given
                linked[at : at + PAIRS_AT_ONCE] = (vectors[a] * vectors[b]).sum(1) / (norms[a] * norms[b]) >= similarity
            left, right = left[linked], right[linked]
            count = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
            smallest = smallest_node(nodes, left, right)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(smallest[some]), pa.array(nodes[some]), pa.array(count[some].astype(np.int64))], ["a", "b", "links"]
            )

    return compare


def near_duplicates(
    vectors: DataFrame,
    similarity: float = 0.98,
    lists: int | None = None,
    margin: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is at least `similarity`.
    n_links counts the linked rows, component_id is the smallest vec_id reachable over links. A
    row without label or comparable vector links with nothing. Rows without vec_id are counted as
    links, but name no component.

    `lists` defaults to a sixteenth of the square root of the number of distinct vectors. `margin`
    is how far beyond a list's border a vector may lie and still visit it. It defaults to the distance
    that belongs to `similarity`, so that no pair can be missed; a smaller one loses links across borders.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    valid = comparable(rows.where("label is not null"))
    same = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    same = saved(same.withColumn("node", F.monotonically_increasing_id()), "vectors")
    fitted = sample(same, "node", sample_rows)
    outcome = same.select("node", F.lit(0).cast("long").alias("links")).limit(0)
    joined = outcome.select("node", F.col("links").alias("component"))
    if len(fitted):
        count = lists or max(1, round(same.count() ** 0.5 / 16))
        quantiser = Quantiser(fitted / np.linalg.norm(fitted, axis=1)[:, None], count)
        reach = max(0.0, 2 - 2 * similarity) ** 0.5 + 1e-6 if margin is None else margin
        listed = same.select("node", "label", "copies", "embedding").mapInArrow(
            _listed(quantiser, reach), "node long, label string, copies long, embedding array<double>, list long, at_home boolean, codes binary"
        )
        listed = saved(listed.withColumn("group", F.struct("label", "list")), "lists")
        units = visited_blocks(listed, "group", "node", "at_home", block_rows, 2 * block_rows)
        found = saved(by_unit(units, _linked(quantiser, similarity), "a long, b long, links long", batch_rows=1024), "vector_links")
        outcome = found.groupBy(F.col("b").alias("node")).agg(F.sum("links").alias("links"))
        joined = components(found.select("a", "b"))
    named = same.join(outcome, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = saved(named.join(smallest, "component").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "named")
    keyed = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept")
    )
