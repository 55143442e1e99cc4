"""Connected components by iterative graph contraction.

In each iteration, every task runs union-find on its own edges. A node that appears in several tasks
links their local roots, and those links form the next, smaller graph. Edges are never grouped by
node, so high-degree nodes cause no skew, and the number of iterations is logarithmic in the size of
the largest component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staffcast.llm.salting import salted_lookup_join
from staffcast.sources.scratch import checkpoint, checkpoint_and_count

EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over 0 .. n - 1. `roots` holds the smallest member of each element's set."""

    def __init__(self, n: int):
        self.roots = np.arange(n)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each endpoint of the (node, other) edges, all bigint.

    A component's id is one of its node ids. A task holds about `task_edges` edges at a time.
    """
    edges, n_edges = checkpoint_and_count(edges.select("node", "other").distinct())
    mappings = []
    while n_edges or not mappings:
        mapping, n_edges = _contract_edges(edges, n_edges, task_edges)
        edges = mapping.select(
            F.col("component").alias("node"), F.explode("ties").alias("other")
        )
        edges = edges.distinct()
        mappings.append(mapping.drop("ties"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_lookup_join(
            mapping, labels.toDF("component", "merged"), "component"
        )
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
        labels = checkpoint(labels)
    return labels


def add_component_leaders(
    nodes: DataFrame, edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `leader` column to the distinct `nodes`: the minimum `first` in each component."""
    labelled = nodes.join(connected_components(edges, task_edges), "node", "left")
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return salted_lookup_join(labelled, leaders, "component").drop("component", "first")


def _contract_edges(
    edges: DataFrame, n_edges: int, task_edges: int
) -> tuple[DataFrame, int]:
    """Return each node's assigned root and its other roots (`ties`), plus the total `ties` count."""
    # Pick roots in hash order. In id order, a path graph would shrink by only one node per step.
    ranked = edges.selectExpr(
        "*", "xxhash64(node) AS rank", "xxhash64(other) AS other_rank"
    )
    roots = ranked.repartition(max(1, math.ceil(n_edges / task_edges))).mapInArrow(
        partial(_find_local_roots, task_edges), "node bigint, root bigint, rank bigint"
    )
    mapping = (
        roots.groupBy("node")
        .agg(
            F.min_by("root", "rank").alias("component"),
            F.collect_set("root").alias("roots"),
        )
        .selectExpr("node", "component", "array_remove(roots, component) AS ties")
    )
    metrics = Observation()
    mapping = checkpoint(
        mapping.observe(metrics, F.expr("coalesce(sum(array_size(ties)), 0) AS n_ties"))
    )
    return mapping, metrics.get["n_ties"]


def _find_local_roots(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * task_edges:
            yield _find_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_roots(pa.concat_batches(buffer))


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"], edges["other"]])
    # XXH64 is a bijection on 64-bit integers, so equal ranks imply equal nodes.
    ranks, first_indices, node_indices = np.unique(
        np.concatenate([edges["rank"], edges["other_rank"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    forest = UnionFind(len(ranks))
    forest.merge(*node_indices.reshape(2, -1))
    return pa.record_batch(
        {"node": nodes, "root": nodes[forest.roots], "rank": ranks[forest.roots]}
    )
