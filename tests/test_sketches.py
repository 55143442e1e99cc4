"""Test that the approximate jobs stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from staffcast import jobs
from staffcast.functions.sketches import (
    MergeableAggregate,
    distinct_sketch,
    exact_count,
    quantile_sketch,
    sketch_quantiles,
)
from staffcast.operators.profiles import PERCENTILES
from staffcast.operators.records import FAN_IN
from staffcast.operators.tree_merge import tree_aggregate


def collect_values_by_key(dataset, definition: str, keys: str):
    values_expr = "coalesce(list(value) FILTER (value IS NOT NULL), []) AS values"
    return dataset.frame(
        definition, f"SELECT {keys}, {values_expr} FROM {{}} GROUP BY ALL"
    )


def assert_profile_is_close(profile, exact) -> None:
    rows = profile.toPandas().merge(exact, validate="one_to_one")
    assert len(rows) == len(exact)
    for row in rows.itertuples():
        n = len(row.values)
        n_distinct = len(np.unique(row.values))
        assert row.n == n
        assert abs(row.cardinality - n_distinct) <= max(2, 0.05 * n_distinct)
        estimates = [getattr(row, name) for name in PERCENTILES]
        assert estimates == sorted(estimates) and np.isin(estimates, row.values).all()
        for estimate, quantile in zip(estimates, PERCENTILES.values()):
            assert (row.values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (row.values > estimate).sum() <= (1.01 - quantile) * n + 1


@pytest.fixture(params=["awkward", "large"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_measure_profile(spark, dataset):
    exact = collect_values_by_key(dataset, "measure_values", "measure")
    assert_profile_is_close(jobs.approx_measure_profile(spark, dataset.path), exact)


def test_rollup_medians(spark, dataset):
    exact = collect_values_by_key(
        dataset, "measure_values", "dept, post_pd, measure"
    ).dropna()
    estimates = jobs.approx_rollup_medians(spark, dataset.path).toPandas()
    rows = estimates.merge(exact)
    assert len(rows) == len(exact) == len(estimates)
    for row in rows.itertuples():
        assert row.n == len(row.values)
        assert row.median in row.values if row.n else np.isnan(row.median)
        assert (
            max((row.values < row.median).sum(), (row.values > row.median).sum())
            <= 0.51 * row.n
        )


def test_roc_curves(spark, dataset):
    curves = (
        jobs.approx_roc_curve(spark, dataset.path).orderBy("fpr_percent").toPandas()
    )
    query = """SELECT measure, sum(1 - target)::DOUBLE AS fp, sum(target)::DOUBLE AS tp
               FROM {} GROUP BY measure, value ORDER BY value DESC"""
    for measure, counts in dataset.frame("training_measures", query).groupby("measure"):
        fpr, tpr = (
            np.append(0, counts[c].cumsum() / counts[c].sum()) for c in ("fp", "tp")
        )
        curve = curves[curves["measure"] == measure]
        assert list(curve["fpr_percent"]) == list(range(101))
        assert curve["tpr"].is_monotonic_increasing and curve["tpr"].iloc[-1] == 1
        # The exact curve is monotonic, so take the point with the same FPR + TPR as the nearest.
        nearest_tpr = np.interp(
            curve["fpr_percent"] / 100 + curve["tpr"], fpr + tpr, tpr
        )
        assert np.abs(nearest_tpr - curve["tpr"]).max() <= 0.002


def test_tree_aggregate_merges_sketches_with_bounded_fan_in(spark):
    df = spark.range(0, 90_000, 1, 300).selectExpr(
        "id % 2 AS key", "double(id) AS value", "spark_partition_id() AS task"
    )
    aggregates = {
        "most_merged": MergeableAggregate(
            "size(collect_set(task))", "greatest(max({0}), count(*))"
        ),
        "n": exact_count("value"),
        "ranks": quantile_sketch("value"),
        "kinds": distinct_sketch("value"),
    }
    merged = tree_aggregate(df, ["key"], aggregates).selectExpr(
        "most_merged",
        "n",
        f"{sketch_quantiles('ranks', [0.5])}[0]",
        "hll_sketch_estimate(kinds)",
    )
    expected = (
        FAN_IN,
        45_000,
        pytest.approx(45_000, abs=200),
        pytest.approx(45_000, rel=0.03),
    )
    assert list(map(tuple, merged.collect())) == [expected] * 2
