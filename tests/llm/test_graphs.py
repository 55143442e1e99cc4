"""Tests for the connected components, tiling and salted joins used by near-duplicate operators."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.salting import salted_lookup_join
from staffcast.llm.tiles import compare_in_tiles, replicate_to_tiles
from staffcast.sources.tables import literal_table
from tests.llm.support import collect_multiset, reference_components
from tests.support import override_spark_conf


@pytest.mark.parametrize("task_edges", [120, 100_000])
def test_connected_components_of_path_star_and_random_graphs(spark, task_edges):
    rng = random.Random(1)
    edges = [*pairwise(range(300)), *((300, leaf) for leaf in range(301, 600))]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(170)]
    edges_df = literal_table(spark, edges, "node bigint, other bigint")
    actual = dict(connected_components(edges_df, task_edges).collect())

    expected = reference_components(900, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(actual[node] in expected[node] for node in actual)
    assert all(actual[left] == actual[right] for left, right in edges)


@pytest.mark.parametrize("n_settled", [0, 40, 100])
def test_compares_each_unresolved_bucket_pair_once_in_bounded_tiles(spark, n_settled):
    entries = [(node, 0 if node < 60 else node % 7) for node in range(100)]
    entries_df = literal_table(spark, entries, "node bigint, key int")
    is_settled = F.expr(f"node < {n_settled} AND key < 6")
    tiled_df = replicate_to_tiles(
        entries_df.withColumn("settled", is_settled), ["key"], 8
    )
    assert tiled_df.groupBy("key", "tile").count().agg(F.max("count")).first()[0] <= 30

    def list_pairs(rows, pairs):
        nodes = np.asarray(rows["node"])
        endpoints = np.sort(
            np.hstack([np.empty((2, 0), int), *(nodes[[a, b]] for a, b in pairs)]), 0
        )
        return pa.record_batch({"low": endpoints[0], "high": endpoints[1]})

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        compared_pairs = collect_multiset(
            compare_in_tiles(tiled_df, ["key"], list_pairs, "low bigint, high bigint")
        )
    candidate_pairs = [
        (a, b, key)
        for (a, key), (b, other_key) in combinations(entries, 2)
        if key == other_key
    ]
    assert compared_pairs == Counter(
        (a, b) for a, b, key in candidate_pairs if b >= n_settled or key == 6
    )


def test_estimated_bucket_sizes_bound_tiles_without_dropping_pairs(spark):
    bucket_sizes = [3000, 520, 260, 250, *[2] * 500, *[1] * 4000]
    keys = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes).tolist()
    entries_df = literal_table(spark, enumerate(keys), "node bigint, key int")
    tiled_df = replicate_to_tiles(entries_df, ["key"], 256)
    assert (
        tiled_df.groupBy("key", "tile").count().agg(F.max("count")).first()[0]
        <= 2.5 * 256
    )

    def count_pairs(_, pairs):
        return pa.record_batch({"n": [sum(len(left) for left, _ in pairs)]})

    (n_compared,) = (
        compare_in_tiles(tiled_df, ["key"], count_pairs, "n bigint")
        .agg(F.sum("n"))
        .first()
    )
    assert n_compared == sum(size * (size - 1) // 2 for size in bucket_sizes)


def test_salted_join_spreads_hot_key_across_partitions(
    spark, as_if_large, fixed_partitions
):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id < 3900, 0, nullif(id, 3999)) AS key"
    )
    lookup_df = spark.range(3950).selectExpr("id AS key", "id + 1 AS value")
    joined_rows = (
        salted_lookup_join(skewed_df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined_rows) == 4000
    assert all(
        row.value == (row.key + 1 if row.id < 3950 else None) for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 2000
