"""Identify redundant screened features by pairwise correlation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staffcast.functions.numbers import EPSILON
from staffcast.operators.moments import pairwise_correlations
from staffcast.operators.profiles import describe
from staffcast.operators.tally import count_values
from staffcast.plans.screening.profiles import build_screening_features
from staffcast.plans.screening.univariate import by_lm_auc, linear_auc
from staffcast.sources.tables import Inputs, literal_table
from staffcast.study import DEFAULT_STUDY, Study

_SCHEMA = """
    feature string, lm_auc double, rank_no int, status string, covered_by string,
    correlation double"""


def prune_redundant_features(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    label: str = "target",
    limit: float = 0.9,
) -> DataFrame:
    """Greedily select features by AUC and map each redundant one to a correlated selected feature.

    Features are processed in descending AUC order. One is 'redundant' if its absolute correlation
    with a 'kept' feature exceeds `limit`, and 'constant' if it has fewer than two distinct values.
    """
    features = build_screening_features(spark, data, study)
    value_counts = count_values(features, [label])
    ranked = (
        linear_auc(value_counts)
        .join(
            describe(value_counts).select("feature", "cardinality", "mean"), "feature"
        )
        .coalesce(1)
        .sortWithinPartitions(by_lm_auc(), "feature")
        .collect()
    )
    names = features.names
    means = {row.feature: row.mean or 0.0 for row in ranked}
    mean_vector = np.array([means[name] for name in names])
    correlations = pairwise_correlations(features.to_vectors(), mean_vector)

    selected_indices, rows = [], []
    for rank, row in enumerate(ranked, 1):
        index = names.index(row.feature)
        correlated = np.flatnonzero(
            np.abs(correlations[index, selected_indices]) > limit + EPSILON
        )
        if row.cardinality < 2:
            status_fields = "constant", None, None
        elif len(correlated):
            match_index = selected_indices[correlated[0]]
            status_fields = (
                "redundant",
                names[match_index],
                correlations[index, match_index],
            )
        else:
            status_fields = "kept", None, None
            selected_indices.append(index)
        rows.append((row.feature, row.lm_auc, rank, *status_fields))
    return literal_table(spark, rows, _SCHEMA)
