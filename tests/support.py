"""Helpers for comparing Spark results with SQL definitions and brute-force references."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffcast.definitions import resolve_sql_steps
from staffcast.limits import SETTING_PREFIX
from staffcast.sources.tables import SCHEMAS, table_path


class Dataset:
    """A directory of input tables, with SQL definitions evaluated on demand in DuckDB."""

    def __init__(self, path: str):
        self.path = path
        self._db = duckdb.connect(config={"temp_directory": ""})
        for table in SCHEMAS:
            self._db.read_parquet(table_path(path, table)).create_view(table)

    def table(self, name: str, query: str = "SELECT * FROM {}") -> pa.Table:
        for step, sql in resolve_sql_steps(name).items():
            self._db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return pa.table(self._db.sql(query.format(name)))

    def frame(self, name: str, query: str = "SELECT * FROM {}") -> pd.DataFrame:
        return self.table(name, query).to_pandas()


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_size_limits(
    spark: SparkSession, block_values: int = 100
) -> AbstractContextManager[None]:
    """Lower the size limits so that small inputs exercise the large-input code paths."""
    settings = {
        SETTING_PREFIX + "broadcast_bytes": "0",
        SETTING_PREFIX + "group_rows": "5",
        SETTING_PREFIX + "block_values": str(block_values),
        SETTING_PREFIX + "task_values": "30000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return override_spark_conf(spark, settings)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual, expected = _in_order(actual), _in_order(expected)
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-7, 1e-8, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(f"{name}: {[(a, b) for a, b in pairs if a != b][:5]}")


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def auc(scores, labels) -> float:
    """Compute ROC AUC from the Mann-Whitney statistic, ignoring rows with missing scores."""
    scores = np.asarray(scores, float)
    positive = np.asarray(labels) == 1
    has_score = ~np.isnan(scores)
    ranks = pd.Series(scores[has_score]).rank().to_numpy()
    positive = positive[has_score]
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum())


def fit_reference_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the intercept and coefficients from Newton's method with backtracking line search."""
    design = np.column_stack([np.ones(len(labels)), design])
    penalty = np.array([0.0] + [ridge] * (design.shape[1] - 1))
    signs = np.where(np.asarray(labels) == 1, -1.0, 1.0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, signs * (design @ weights)).sum() + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(200):
        error_prob = np.exp(-np.logaddexp(0, -signs * (design @ weights)))
        hessian = (design.T * error_prob * (1 - error_prob)) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (signs * error_prob) + penalty * weights
        )
        while loss(weights - step) > loss(weights) * (1 + 1e-13):
            step /= 2
        weights -= step
        if np.abs(design @ step).max() < 1e-9:
            break
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _in_order(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by float columns rounded to five decimal places."""
    is_float_by_column = {
        field.name: pa.types.is_floating(field.type) for field in table.schema
    }
    sort_keys = {
        name: (
            pa.array(np.round(table[name].to_numpy() + np.pi, 5))
            if is_float
            else table[name]
        )
        for name, is_float in sorted(
            is_float_by_column.items(), key=lambda item: item[1]
        )
    }
    indexed = pa.table({**sort_keys, "_row": np.arange(len(table))})
    return table.take(
        indexed.sort_by([(name, "ascending") for name in sort_keys])["_row"]
    )
