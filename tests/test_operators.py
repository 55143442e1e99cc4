"""Compare the generic operators with pandas and NumPy, for small- and large-input strategies."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from staffcast.functions.periods import Calendar
from staffcast.operators import metrics, profiles
from staffcast.operators.dedup import drop_duplicates_within_batches
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.joins import Lookup, lookup_join
from staffcast.operators.ordering import add_row_numbers, add_running_totals
from staffcast.operators.reshape import lower_case_names
from staffcast.operators.rollup import STATISTICS, rollup
from staffcast.operators.series import add_trends, fill_gaps
from staffcast.operators.tally import count_values
from staffcast.sources.tables import literal_table
from tests.support import auc, collect_sorted_rows

MONTHS = Calendar(201710, 201912).periods


@pytest.fixture(scope="module")
def observations():
    """Generate continuous, tied, zero-inflated and partly missing features with a nullable label."""
    rng, n = np.random.default_rng(1), 9000
    label = rng.integers(0, 2, n).astype(float)
    pdf = pd.DataFrame(
        {
            "smooth": 1e6 + rng.lognormal(label, 1.0),
            "tied": rng.integers(-3, 4, n) * -1.0,
            "hot": np.where(rng.random(n) < 0.6, 0.0, rng.normal(-label)),
            "incomplete": np.where(rng.random(n) < 0.5, np.nan, rng.random(n).round(2)),
            "label": np.where(rng.random(n) < 0.1, np.nan, label),
        }
    )
    return pdf, list(pdf.columns[:-1])


def compute_series(spark, values):
    rows = [("a", month, value) for month, value in zip(MONTHS, values)]
    df = literal_table(spark, reversed(rows), "key string, month int, value double")
    filled = fill_gaps(df, ["key"], "month")
    return add_trends(filled, ["key"], "month", [1, 2, 5]).orderBy("month").toPandas()


def test_gap_filling_and_trends_match_known_values(spark):
    series = compute_series(spark, [None, 10, None, None, 40, 20, None])
    assert list(series["gap"]) == [
        "leading",
        None,
        "inner",
        "inner",
        None,
        None,
        "trailing",
    ]
    assert_allclose(series["value"], [np.nan, 10, 20, 30, 40, 20, 20])
    assert_allclose(series["total"], [0, 10, 15, 20, 25, 24, 70 / 3])
    assert_allclose(series["mav_5"], [0, 10, 15, 20, 25, 24, 26])
    assert list(series["mav_2_trend"]) == [0, 0, 0, 1, 1, 1, -1]


def test_constant_series_has_no_trend(spark):
    assert (
        not compute_series(spark, [0.1] * 24)
        .filter(regex="trend|vs_total")
        .to_numpy()
        .any()
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=len(MONTHS)))
def test_series_match_pandas(spark, values):
    series = compute_series(spark, values)
    filled = pd.Series(values, dtype=float).interpolate()
    assert_allclose(series["value"].astype(float), filled, atol=1e-6)
    assert_allclose(series["total"], filled.expanding().mean().fillna(0), atol=1e-6)
    assert_allclose(series["mav_5"], filled.rolling(5, 1).mean().fillna(0), atol=1e-6)


def test_rollup_matches_pandas(spark, either_size):
    groups = {
        "even": [4, 1, 9, 2, 2, 7],
        "odd": [3, 3, 3, 8, 1, None, 5, 0],
        "one": [5],
    }
    groups |= {"none": [None] * 7, "equal": [0.1] * 9, "few": [1, 2], None: [1]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    summary = rollup(literal_table(spark, rows, "key string, x double"), ["key"], ["x"])
    expected = pd.DataFrame(rows).groupby(0)[1].agg(["size", *STATISTICS])
    assert_allclose(summary.orderBy("key").drop("key").toPandas(), expected, rtol=1e-12)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_plain_join(spark, either_size, how, match_nulls):
    df = spark.range(60).selectExpr(
        "id", "if(id < 30, 0, if(id < 45, NULL, id)) AS key"
    )
    lookup = literal_table(
        spark, [(0, "hot"), (None, "null"), (50, "rare")], "k bigint, v string"
    )
    condition = F.expr("key <=> k" if match_nulls else "key = k")
    joined = lookup_join(df, lookup.toDF("key", "v"), ["key"], how, match_nulls)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, condition, how).drop("k")
    )


@pytest.mark.parametrize(
    "nested", ["struct(text)", "array(text, NULL)", "array(struct(array(text)))"]
)
def test_lookup_size_estimate_includes_nested_strings(spark, nested):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    lookup = Lookup.of(
        df.selectExpr("id", f"if(id > 0, {nested}, NULL) AS value"), ["id"]
    )
    assert 9000 < lookup.n_bytes < 10_000


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, fixed_partitions
):
    df = spark.range(0, 3200, 1, 32).selectExpr("0L AS key")
    joined = lookup_join(
        df, spark.range(5).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert partition_sizes.sum() == 3200 and partition_sizes.max() < 3200 / 2


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id % 1000 = 0, string(id), NULL) AS key"
    )
    deduplicated = drop_duplicates_within_batches(df)
    assert deduplicated.count() == 8
    assert collect_sorted_rows(deduplicated.distinct()) == collect_sorted_rows(
        df.distinct()
    )


def test_rows_are_numbered_across_partitions(spark, either_size, fixed_partitions):
    df = spark.range(500).selectExpr(
        "nullif(id % 7 DIV 5, 1) AS key", "id * 37 % 500 AS x"
    )
    numbered = add_row_numbers(df, [F.desc("x")], "no", ["key"], group_size="size")
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY x DESC) AS no",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    assert collect_sorted_rows(numbered) == collect_sorted_rows(expected)


def test_row_numbering_spreads_duplicate_rows_across_partitions(
    spark, fixed_partitions
):
    duplicates = spark.range(0, 800, 1, 32).selectExpr("0 AS x")
    numbered = add_row_numbers(duplicates, ["x"], "no").withColumn(
        "task", F.spark_partition_id()
    )
    result = numbered.toPandas()
    assert sorted(result["no"]) == list(range(1, 801))
    assert result["task"].value_counts().max() < 200


def test_running_totals_across_partitions(spark, either_size, fixed_partitions):
    df = spark.range(300).selectExpr("id % 2 AS key", "id", "id % 7 AS n")
    expected = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY key) AS total",
        "sum(n) OVER (PARTITION BY key ORDER BY id) AS so_far",
    )
    totals = add_running_totals(df, ["id"], ["n"], ["key"])
    assert collect_sorted_rows(
        totals.select(*df.columns, "n_total", "n_so_far")
    ) == collect_sorted_rows(expected)


def test_lower_case_names_raises_on_collision(spark):
    with pytest.raises(ValueError, match="collide"):
        lower_case_names(spark.range(1).selectExpr("id", "id AS ID"))


def test_profiles_match_pandas(spark, either_size, observations):
    pdf, names = observations
    frequencies = count_values(FeatureSet.from_wide(spark.createDataFrame(pdf), names))
    profile = profiles.describe(frequencies).toPandas().set_index("feature").loc[names]
    methods = ["count", "nunique", "mean", "std", "min", "max", "kurt", "skew"]
    moments = profile.drop(columns=list(profiles.PERCENTILES))
    assert_allclose(moments, pdf[names].agg(methods).T, rtol=1e-7)
    expected = pdf[names].quantile(list(profiles.PERCENTILES.values())).T
    assert_allclose(profile[list(profiles.PERCENTILES)], expected, rtol=1e-12)


def test_profiles_handle_small_samples_and_constant_columns(spark):
    columns = {
        "known": [1, 2, 2, 3, 4, 7, 11, 30],
        "constant": [0.1] * 5,
        "three": [1, 2, 4],
    }
    columns |= {"two": [1, 2], "one": [1], "none": []}
    rows = zip(*(values + [None] * (8 - len(values)) for values in columns.values()))
    df = literal_table(spark, rows, ", ".join(f"{name} double" for name in columns))
    profile = profiles.describe(count_values(FeatureSet.from_wide(df, list(columns))))
    known, constant, three, two, one, none = map(
        {r[0]: r for r in profile.collect()}.get, columns
    )
    assert_allclose(
        [known.p95, known.skew, known.kurtosis], [23.35, 2.255174, 5.33652], rtol=1e-6
    )
    assert (constant.stddev, constant.skew, constant.kurtosis) == (0, 0, 0)
    assert three.skew > 0 and three.kurtosis is two.skew is one.stddev is None
    assert tuple(none)[1:] == (0, 0, *[None] * 11)


def test_frequency_table_block_size_is_bounded(spark, as_if_large, observations):
    pdf, names = observations
    frequencies = count_values(FeatureSet.from_wide(spark.createDataFrame(pdf), names))
    block_sizes = frequencies.for_labels("*").map(
        lambda sample: [{"n": len(sample.values)}], "n int"
    )
    assert block_sizes.agg(F.max("n")).first()[0] <= 200


def test_auc_matches_rank_based_reference(spark, either_size, observations):
    pdf, names = observations
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    labelled = pdf.dropna(subset="label")
    frequencies = count_values(FeatureSet.from_wide(df, names, ["label"]), ["label"])
    for row in metrics.feature_auc(frequencies).collect():
        assert row.auc == pytest.approx(auc(labelled[row.feature], labelled["label"]))
    expected = auc(labelled["hot"], labelled["label"])
    assert metrics.evaluate(df, "hot", "label").first().auc == pytest.approx(expected)


def test_metrics_match_known_values(spark):
    rows = [(0.0, 1), (0.5, 0), (0.5, 1), (0.8, 1), (0.9, 0)]
    result = metrics.evaluate(
        literal_table(spark, rows, "p double, y int"), "p", "y"
    ).first()
    assert result.auc == pytest.approx(1.5 / 6)
    assert result.logloss == pytest.approx(-np.log([1e-15, 0.5, 0.5, 0.8, 0.1]).mean())
    assert (result.precision, result.recall, result.f1) == pytest.approx(
        (1 / 2, 1 / 3, 2 / 5)
    )
