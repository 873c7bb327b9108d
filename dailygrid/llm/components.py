"""Connected components of a graph of links, by repeated contraction.

In each pass every node points at the neighbour (or itself) that comes first in some order, and the
ends of all links move to what they point at, until no link is left. Passes take turns between the
order of the nodes, which resolves a group at once if all of it is linked to its smallest node, and
an order drawn anew, which shrinks chains, too, by a constant share. Every join is between links and a table
with one row per node, which Spark can split when a node has very many links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    `links` has integer columns `a` and `b`; direction, repeats and self-links don't matter, rows
    with a null end are ignored.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, turn = edges.select(F.col("a").alias("node"), F.col("b").alias("label")), 0
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to"))
        ends = ends.union(edges.select("b", F.explode(F.array("a", "b"))))
        first = F.min(F.struct(F.xxhash64("to", F.lit(turn)), "to"))["to"] if turn % 2 else F.min("to")
        step = saved(ends.groupBy("node").agg(first.alias("to")), "steps")
        if turn:
            onward = step.select(F.col("node").alias("label"), "to")
            labels = saved(labels.join(onward, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        else:
            labels = step.select("node", F.col("to").alias("label"))
        moved = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
        moved = moved.join(step.select(F.col("node").alias("b"), F.col("to").alias("d")), "b").where("c <> d")
        edges, turn = saved(moved.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links"), turn + 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return saved(labels.join(smallest, "label").select("node", "component"), "components")


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 joined by links left[i]-right[i], the smallest node each one reaches."""
    labels = np.arange(count)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        for ends in (left, right, labels[left], labels[right]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def smallest_node(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows joined by links left[i]-right[i], the smallest of the `nodes` that each row reaches."""
    lowest, smallest = smallest_linked(len(nodes), left, right), nodes.copy()
    np.minimum.at(smallest, lowest, nodes)
    return smallest[lowest]
