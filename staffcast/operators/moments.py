"""Element-wise moments of a vector column, plus label and pairwise correlations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.numbers import EPSILON
from staffcast.operators.records import Record, as_matrix, sum_batches

PARTIAL_MOMENTS_SCHEMA = """
    mean double, variance double, lowest double, highest double, covariance double, n double,
    base_rate double"""

_CANCELLATION_TOLERANCE = 1e-12
"""A variance below this fraction of the mean square is treated as rounding error on a constant."""

_AGGREGATES = {
    "mean": "avg({x})",
    "variance": "var_pop({x})",
    "lowest": "min({x})",
    "highest": "max({x})",
    "covariance": "covar_pop(value, {y})",
    "n": "double(count({y}))",
    "base_rate": "avg({y})",
}


class Moments(NamedTuple):
    """Population moments over the labelled rows; arrays have one entry per variable."""

    mean: np.ndarray
    variance: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    covariance: np.ndarray
    n: float
    base_rate: float

    @property
    def has_range(self) -> np.ndarray:
        return self.highest - self.lowest > EPSILON

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.base_rate < 1

    @property
    def correlation(self) -> np.ndarray:
        """Pearson's correlation with the label; NaN if either is constant."""
        is_defined = self.has_range & self.has_both_classes
        std_product = np.sqrt(self.variance * self.base_rate * (1 - self.base_rate))
        return self.covariance / np.where(is_defined, std_product, np.nan)


def vector_moments(
    df: DataFrame, n_features: int, labels: Sequence[Column]
) -> list[Moments]:
    """Compute moments for all binary labels in one pass. `df.features` must not contain nulls."""
    label_columns = {f"_y{index}": label for index, label in enumerate(labels)}
    aggregates = [
        F.expr(f"coalesce({sql.format(x=f'if({y} IS NULL, NULL, value)', y=y)}, 0D)")
        for y in label_columns
        for sql in _AGGREGATES.values()
    ]
    moments_df = (
        df.withColumns(label_columns)
        .select(*label_columns, F.posexplode("features").alias("position", "value"))
        .groupBy("position")
        .agg(*aggregates)
    )
    stats = np.zeros((n_features, len(aggregates)))
    for position, *values in moments_df.collect():
        stats[position] = values
    return [
        Moments(*arrays, n.max(initial=0), base_rate.max(initial=0))
        for *arrays, n, base_rate in stats.T.reshape(
            len(labels), len(_AGGREGATES), n_features
        )
    ]


def partial_moments(
    values: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> Record:
    """Compute one variable's `PARTIAL_MOMENTS_SCHEMA` record from counts of its ascending values."""
    n = float(counts.sum())
    weights = counts / n
    base_rate = positives.sum() / n
    with np.errstate(over="ignore", invalid="ignore"):
        mean = (weights * values).sum()
        deviations = values - mean
        variance = (weights * deviations**2).sum()
        covariance = (deviations * (positives - base_rate * counts)).sum() / n
    return Moments(
        mean, variance, values[0], values[-1], covariance, n, base_rate
    )._asdict()


def merge_moments(partials_df: DataFrame, n_features: int) -> Moments:
    """Merge `PARTIAL_MOMENTS_SCHEMA` rows into overall moments of the variable at each `position`."""
    weighted_mean = "sum(n * {0}) OVER (PARTITION BY position) / sum(n) OVER (PARTITION BY position)"
    deviations = [
        f"{name} - {weighted_mean.format(name)} AS {name}_gap"
        for name in ("mean", "base_rate")
    ]
    aggregates = (
        "sum(n * mean) / sum(n)",
        "sum(n * (variance + mean_gap * mean_gap)) / sum(n)",
        "min(lowest)",
        "max(highest)",
        "sum(n * (covariance + mean_gap * base_rate_gap)) / sum(n)",
        "sum(n)",
        "sum(n * base_rate) / sum(n)",
    )
    moments_df = (
        partials_df.selectExpr("*", *deviations)
        .groupBy("position")
        .agg(*map(F.expr, aggregates))
    )
    stats = np.zeros((n_features, len(aggregates)))
    for position, *values in moments_df.collect():
        stats[position] = values
    *arrays, n, base_rate = stats.T
    return Moments(*arrays, n.max(initial=0), base_rate.max(initial=0))


def pairwise_correlations(df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Compute the Pearson correlation matrix of `df.values` over pairwise-complete rows.

    An entry is NaN if either element is constant in those rows. Each task computes its products
    locally and emits only four square matrices. `centres` should be close to the means for
    numerical stability.
    """

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        centred = as_matrix(batch["values"]) - centres
        is_finite = np.isfinite(centred)
        centred[~is_finite] = 0
        # Elements with no missing values share a single all-ones mask column.
        has_missing = ~is_finite.all(axis=0)
        masks = np.column_stack([np.ones(len(is_finite)), is_finite[:, has_missing]])
        mask_indices = has_missing.cumsum() * has_missing
        masked_sums = (
            (masks.T @ masks)[mask_indices],
            centred.T @ masks,
            (centred**2).T @ masks,
        )
        return np.stack(
            [
                *(matrix.take(mask_indices, axis=1) for matrix in masked_sums),
                centred.T @ centred,
            ]
        )

    shape = 4, len(centres), len(centres)
    n, sums, sum_squares, cross_products = sum_batches(
        df.select("values"), compute_cross_products, shape
    )
    scaled_var = n * sum_squares - sums**2
    scaled_var[scaled_var <= _CANCELLATION_TOLERANCE * n * sum_squares] = np.nan
    return (
        (n * cross_products - sums * sums.T) / np.sqrt(scaled_var * scaled_var.T)
    ).clip(-1, 1)
