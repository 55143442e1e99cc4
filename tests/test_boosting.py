"""Tests for boosted trees against MLlib and brute force, and for hyperparameter search."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.profiles import quantile_edges
from staffcast.operators.tally import count_values
from staffcast.sources.tables import read_table, write_table


@pytest.fixture
def noisy_product(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "array(double(id % 11), double(id * id % 13)) AS features",
        "int(id % 2) AS fold",
        "id",
    )
    return df.withColumn(
        "y", F.expr("int(features[0] * features[1] + pmod(hash(id), 90) > 85)")
    )


def test_quantile_edges_give_equal_frequency_bins_and_isolate_rare_value(
    spark, either_size
):
    df = spark.range(1000).selectExpr("id", "int(id > 0) AS rare", "7 AS constant")
    edges = quantile_edges(count_values(FeatureSet.from_wide(df, df.columns)), 4)
    assert [feature_edges.tolist() for feature_edges in edges] == [
        [249.5, 499.5, 749.5],
        [0.5],
        [],
    ]
