"""Compare series derived per task from a wide panel with Spark window function results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from staffcast.functions.numbers import zero_if_null, round_array_stably
from staffcast.limits import SETTING_PREFIX
from staffcast.operators.blocks import ValueCounts
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.profiles import find_extremes
from staffcast.operators.records import rebatch
from staffcast.operators.tally import FrequencyTable, count_values
from staffcast.operators.wide_series import _align_batches_by_entity
from staffcast.plans.panel.features import (
    derive_department_series,
    feature_set,
    series_suffixes,
)
from staffcast.sources.tables import literal_table
from staffcast.study import KEYS
from tests.support import override_spark_conf

STEMS = ("post_pd_count", "wrvus_sum")
WINDOWS = (1, 2, 5, 12)


@pytest.fixture
def panel(spark):
    """Build a synthetic, unbalanced department panel with gaps and non-finite values."""
    rng = np.random.default_rng(0)
    months = [201809, 201810, 201812, 201901, 201902, 201905, 201906, 201907]
    edge_values = [None, None, None, 0.0, 0.1, 0.1, 1.7e308, -np.inf, np.inf, np.nan]
    rows = [
        (dept, month, rng.choice([None, rng.normal()]), rng.choice(edge_values))
        for dept in [None, "", *map(str, range(60))]
        for month in months[: rng.integers(1, 12)]
    ]
    schema = "dept string, post_pd int, post_pd_count double, wrvus_sum double"
    return literal_table(spark, rows[::-1], schema)


def collect_row_reprs(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("look_ahead", [True, False])
def test_features_match_window_functions_exactly(panel, look_ahead):
    series, n_rows = derive_department_series(panel, WINDOWS, look_ahead)
    expected = FeatureSet.from_long(series, STEMS, series_suffixes(WINDOWS), n_rows)
    actual = feature_set(panel, WINDOWS, look_ahead)
    assert actual.names == expected.names
    assert collect_row_reprs(actual.frame) == collect_row_reprs(expected.frame)
    assert collect_row_reprs(actual.to_vectors()) == collect_row_reprs(
        expected.to_vectors()
    )

    expected_transformed = collect_row_reprs(
        expected.rounded().map_values(zero_if_null).to_vectors()
    )
    fused = feature_set(
        panel, WINDOWS, look_ahead, change=round_array_stably, zero_if_missing=True
    )
    assert collect_row_reprs(fused.to_vectors()) == expected_transformed
    assert (
        collect_row_reprs(actual.rounded().map_values(zero_if_null).to_vectors())
        == expected_transformed
    )


def test_to_vectors_avoids_explode_window_and_aggregate(panel, capsys):
    feature_set(panel, WINDOWS).to_vectors().explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Generate", "Window", "Aggregate"))


def without_expansion(features: FeatureSet) -> FeatureSet:
    return features.transform(lambda df: df)


@pytest.mark.parametrize("keys", [KEYS, KEYS[::-1]])
@pytest.mark.parametrize(
    "kept",
    ["true", "isnan(wrvus_sum) OR wrvus_sum IS NULL", "wrvus_sum IS NULL", "false"],
)
def test_find_extremes_matches_full_scan(panel, kept, keys):
    df = panel.filter(kept)
    features = feature_set(df.union(df.filter("dept = '7'")), WINDOWS)
    assert collect_row_reprs(find_extremes(features, keys)) == collect_row_reprs(
        find_extremes(without_expansion(features), keys)
    )


def test_find_extremes_bounds_map_in_arrow_output_rows(spark, monkeypatch):
    panel = spark.range(24_000).selectExpr(
        "string(id DIV 12) AS dept",
        "int(201801 + id % 12) AS post_pd",
        "sin(id) AS wrvus_sum",
    )
    features = feature_set(panel, WINDOWS)
    observation = Observation()
    map_in_arrow = type(panel).mapInArrow

    def map_and_observe(*args):
        return map_in_arrow(*args).observe(observation, F.expr("count(*) AS n_rows"))

    monkeypatch.setattr(type(panel), "mapInArrow", map_and_observe)
    assert len(find_extremes(features, KEYS).collect()) == len(features.names)
    n_tasks = spark.sparkContext.defaultParallelism
    assert observation.get["n_rows"] <= 3 * len(features.names) * n_tasks


def unpack_value_counts(frequencies: FrequencyTable) -> dict[str, list[tuple]]:
    """Return each feature's (value, code, weight) tuples in block order."""
    entries_by_feature = {}
    for block in frequencies.blocks.orderBy("block").collect():
        assert block.block < frequencies.blocks_per_feature
        entries_by_feature.setdefault(block.feature, []).extend(
            zip(*ValueCounts.unpack(block.entries))
        )
    return entries_by_feature


@pytest.mark.parametrize(
    ("kept", "block_values", "task_values"),
    [
        ("true", 1000, 100_000),
        ("true", 100, 100_000),
        ("true", 1000, 2000),
        ("true", 100, 2000),
        ("wrvus_sum IS NULL", 100, 100_000),
        ("false", 100, 2000),
    ],
)
def test_value_counts_by_stem_match_full_scan(
    spark, panel, kept, block_values, task_values
):
    df = panel.union(panel.filter("dept = '7'")).filter(kept)
    labels = {"y": F.expr("nullif(pmod(hash(dept, post_pd), 3), 2)")}
    limits = {"block_values": block_values, "task_values": task_values}
    with override_spark_conf(
        spark, {SETTING_PREFIX + name: str(n) for name, n in limits.items()}
    ):
        features = feature_set(df, WINDOWS)
        actual = unpack_value_counts(count_values(features, labels))
    assert actual == unpack_value_counts(
        count_values(without_expansion(features), labels)
    )


def test_entities_are_not_split_across_batches():
    input_batch = pa.record_batch({"dept": list("abbbbbbbcdd")})
    aligned = _align_batches_by_entity(rebatch(iter([input_batch]), 3), "dept")
    assert ["".join(batch["dept"].to_pylist()) for batch in aligned] == [
        "a",
        "bbbbbbb",
        "cdd",
    ]
