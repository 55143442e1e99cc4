"""Dense clusters of near-duplicate vectors, which would otherwise collide in every LSH table.

A dense cluster (the `crowd` column) holds the vectors within the threshold angle of the centroid of
some oversized buckets. Its *core* lies within half that angle. By the triangle inequality, any two
core vectors match, so their links are counted without pairwise comparison. Non-core vectors are
compared with the cluster once, in blocks. The centroid's position affects only performance, never
which links are found.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.numbers import EPSILON, array_sum
from staffcast.llm.cosines import LINKS_SCHEMA, CosineMatcher, to_scaled_matrix
from staffcast.llm.salting import salted_lookup_join
from staffcast.llm.texts import prefix_sums
from staffcast.llm.tiles import replicate_to_tiles
from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint

DENSE_CLUSTER_ROWS = 32
"""A bucket is oversized if it is the primary bucket of more than this many vectors."""


def find_dense_clusters(
    nodes: DataFrame, entries: DataFrame, bucket_keys: Sequence[str], min_cosine: float
) -> DataFrame:
    """Return the `nodes` in dense clusters, checkpointed, with `crowd` and `in_core` columns."""
    oversized_buckets = (
        entries.filter("at_home")
        .groupBy(*bucket_keys)
        .agg(F.min("node").alias("crowd"), F.count("*").alias("n"))
        .filter(F.col("n") > DENSE_CLUSTER_ROWS)
    )
    # Nearly all members collide with the cluster's minimum node in some table, so they get its id.
    assignments = (
        lookup_join(entries, oversized_buckets, bucket_keys, "inner")
        .groupBy("node")
        .agg(F.min("crowd"))
    )
    candidates = checkpoint(
        lookup_join(nodes, assignments.toDF("node", "crowd"), ["node"], "inner")
    )
    candidates = candidates.withColumn(
        "unit", F.arrow_udf(_normalize_vectors, "array<double>")("vector")
    )
    centroids = (
        candidates.select("crowd", F.posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("crowd")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
        .withColumn("length", F.sqrt(_dot("centre", "centre")))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    return checkpoint(
        lookup_join(candidates, centroids, ["crowd"])
        .withColumn("cosine", F.try_divide(_dot("unit", "centre"), "length"))
        .filter(F.col("cosine") >= min_cosine)
        .select(
            *nodes.columns,
            "crowd",
            (F.col("cosine") > half_angle_cosine + EPSILON).alias("in_core"),
        )
    )


def find_intra_cluster_links(
    members: DataFrame, min_cosine: float, chunk_rows: int
) -> DataFrame:
    """Return all links between members of the same dense cluster, as `LINKS_SCHEMA` rows."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.sort_by("chunk").to_batches())
        matcher = CosineMatcher(batch, min_cosine)
        chunk_ids = np.asarray(batch["chunk"])
        in_first_chunk = chunk_ids == chunk_ids[0]
        is_candidate = np.asarray(batch["within"]) | ~in_first_chunk
        matcher.check_block(
            np.flatnonzero(in_first_chunk), np.flatnonzero(is_candidate)
        )
        return pa.table(matcher.found())

    core = members.filter("in_core").select("crowd", "node", "copies")
    totals = core.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    core_links = salted_lookup_join(core, totals, "crowd").selectExpr(
        "node", "other", "n - copies"
    )
    entries = members.selectExpr(
        "crowd", "node", "copies", "vector", "in_core AS settled"
    )
    tiles = replicate_to_tiles(entries, ["crowd"], chunk_rows).groupBy("crowd", "tile")
    return tiles.applyInArrow(compare_tile, LINKS_SCHEMA).union(core_links)


def mark_largest_clusters(entries: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Mark the entries of each oversized bucket's largest dense cluster as `settled`."""
    largest_clusters = (
        entries.groupBy(*bucket_keys, "crowd")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > DENSE_CLUSTER_ROWS)
        .groupBy(*bucket_keys)
        .agg(F.max_by("crowd", "n").alias("crowd"), F.lit(True).alias("settled"))
    )
    return lookup_join(entries, largest_clusters, [*bucket_keys, "crowd"])


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    matrix = to_scaled_matrix(vectors)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    lengths = np.asarray(vectors.value_lengths())
    unpadded = unit_vectors[np.arange(unit_vectors.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(prefix_sums(lengths), unpadded)


def _dot(left: str, right: str) -> Column:
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))
