"""Variable treatment: encode raw numeric and categorical columns as non-null numeric variables.

The scheme follows Zumel and Mount (arXiv:1611.09477). A numeric column produces a copy imputed with
the training mean, and a missing indicator. A categorical column produces an indicator per frequent
level, the level's prevalence, and its smoothed shift in log-odds. Null is treated as its own level.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.concurrency import run_concurrently
from staffcast.functions.numbers import (
    finite_or_null,
    flag,
    logit,
    zero_if_null,
    snap_to_zero,
)
from staffcast.functions.text import quote_identifier, string_literal
from staffcast.operators.joins import Lookup
from staffcast.operators.moments import Moments, vector_moments
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import literal_table, write_table

FREQUENT_LEVEL_THRESHOLD = 0.1
"""Minimum fraction of rows for a level to get an indicator, so a column has at most ten."""

SCORE_SCHEMA = """
    variable string, treatment string, has_range boolean, correlation double, z double,
    threshold double, recommended boolean"""

_CODES = ("prevalence_code", "logit_code")

Level = str | None


class Variable(NamedTuple):
    name: str
    treatment: str
    sql: str
    """SQL expression over encoded rows. Levels come from the data, so `name` is not a column name."""


class Score(NamedTuple):
    variable: str
    treatment: str
    has_range: bool
    correlation: float | None
    z: float | None
    threshold: float
    recommended: bool


def indicator_name(column: str, level: Level) -> str:
    return f"{column}_lev_{'_NA_' if level is None else level}"


def as_columns(variables: Sequence[Variable]) -> list[Column]:
    return [F.expr(variable.sql) for variable in variables]


def as_vector(variables: Sequence[Variable]) -> Column:
    """Assemble the variables of an encoded row into the array column `features`."""
    values = ", ".join(variable.sql for variable in variables)
    return F.expr(f"CAST(array({values}) AS array<double>) AS features")


@dataclass(frozen=True)
class Treatment:
    """Fitted imputation and encoding. Level codes stay in Spark, as cardinality may be high."""

    means: Mapping[str, float]
    incomplete: Sequence[str]
    """The numeric columns that had missing values in the training data."""
    frequent: Mapping[str, Sequence[Level]]
    levels: Mapping[str, Lookup]
    """Per categorical column: each level's `n`, `positives`, `prevalence_code` and `logit_code`."""

    @property
    def variables(self) -> list[Variable]:
        columns = [*self.means, *self.levels]
        return [
            variable for column in columns for variable in self.variables_of(column)
        ]

    def variables_of(self, column: str) -> list[Variable]:
        def make_variable(name: str, treatment: str) -> Variable:
            return Variable(name, treatment, quote_identifier(name))

        if column in self.levels:
            codes = [make_variable(f"{column}_{code}", code) for code in _CODES]
            return codes + self.indicators(column)
        flags = [make_variable(f"{column}_is_bad", "missing_indicator")]
        return [
            make_variable(column, "clean_copy"),
            *(flags if column in self.incomplete else []),
        ]

    def indicators(self, column: str) -> list[Variable]:
        return [
            Variable(
                indicator_name(column, level),
                "indicator_code",
                f"int({quote_identifier(column)} <=> {'NULL' if level is None else string_literal(level)})",
            )
            for level in self.frequent[column]
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply the treatment to a batch or streaming DataFrame. Unseen levels are encoded as 0."""
        return _add_codes(
            _impute(_cast_to_string(df, self.levels), self.means), self.levels
        )

    def save(self, spark: SparkSession, path: str) -> None:
        for index, lookup in enumerate(self.levels.values()):
            write_table(lookup.frame, f"{path}/levels_{index}")
        summary = {
            "means": self.means,
            "incomplete": self.incomplete,
            "frequent": self.frequent,
        }
        write_table(
            literal_table(spark, [[json.dumps(summary)]], "json string"),
            f"{path}/summary",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Treatment:
        summary = json.loads(
            spark.read.schema("json string").parquet(f"{path}/summary").first()[0]
        )
        levels = {
            column: Lookup.of(spark.read.parquet(f"{path}/levels_{index}"), [column])
            for index, column in enumerate(summary["frequent"])
        }
        return cls(**summary, levels=levels)


def fit_treatment(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str
) -> Treatment:
    """Fit the treatment of numeric and categorical columns for a binary label in a single pass."""
    folded_df = _cast_to_string(df, categorical).withColumn("fold", F.lit(0))
    return _TrainingStats.of(folded_df, numeric, categorical, label).treatment()


def fit_cross_frame(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    fold: Column,
) -> tuple[Treatment, DataFrame]:
    """Return the fitted treatment and the training data encoded with out-of-fold logit codes.

    Fitting a code on a row's own label would leak the target and overstate its value on new data.
    """
    folded_df = _cast_to_string(df, categorical).withColumn("fold", fold)
    stats = _TrainingStats.of(folded_df, numeric, categorical, label)
    treatment, *lookups = run_concurrently(
        df.sparkSession,
        stats.treatment,
        *[partial(stats.out_of_fold_codes, column) for column in categorical],
    )
    return treatment, _add_codes(
        _impute(folded_df, treatment.means), dict(zip(categorical, lookups))
    )


def score_variables(
    encoded_df: DataFrame, variables: Sequence[Variable], label: str
) -> list[Score]:
    """Test each variable of a cross frame for correlation with the label."""
    vectors_df = encoded_df.select(label, as_vector(variables))
    [moments] = vector_moments(vectors_df, len(variables), [F.col(label)])
    return score_moments(moments, variables)


def score_moments(moments: Moments, variables: Sequence[Variable]) -> list[Score]:
    """Test each variable for correlation with the label, using precomputed moments.

    The significance thresholds sum to 1, so about one uninformative variable is recommended by
    chance. A negatively correlated logit code is noise by construction.
    """
    treatment_counts = Counter(variable.treatment for variable in variables)
    scores = []
    for (name, treatment, _), has_range, r in zip(
        variables, moments.has_range, moments.correlation
    ):
        threshold = 1 / (len(treatment_counts) * treatment_counts[treatment])
        if math.isnan(r):
            scores.append(
                Score(name, treatment, bool(has_range), None, None, threshold, False)
            )
            continue
        z = r * math.sqrt(moments.n)
        significant = math.erfc(abs(z) / math.sqrt(2)) < threshold
        recommended = significant and (treatment != "logit_code" or r > 0)
        scores.append(Score(name, treatment, True, r, z, threshold, bool(recommended)))
    return scores


def recommended_variables(
    encoded_df: DataFrame, variables: Sequence[Variable], label: str
) -> list[Variable]:
    scores = score_variables(encoded_df, variables, label)
    return [variable for variable, score in zip(variables, scores) if score.recommended]


@dataclass(frozen=True)
class _TrainingStats:
    """Sufficient statistics of the training data for fitting a treatment."""

    cells: Mapping[str, DataFrame]
    """Per categorical column: `n` and `positives` by level and fold."""
    folds: pd.DataFrame
    """By fold: `n`, `positives`, and each numeric column's `<column>_known` and `<column>_sum`."""
    numeric: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        label: str,
    ) -> _TrainingStats:
        aggregates = {"n": F.count("*"), "positives": F.sum(label)}
        for column, value in zip(numeric, map(finite_or_null, numeric)):
            aggregates |= {
                f"{column}_known": F.count(value),
                f"{column}_sum": F.sum(value),
            }
        sums = [F.sum(quote_identifier(name)).alias(name) for name in aggregates]
        keys = {
            f"_level_{i}": F.col(quote_identifier(column))
            for i, column in enumerate(categorical)
        }
        levels = F.array(*keys).cast("array<string>")
        # Pre-aggregate by all categorical columns, so only the aggregated rows are exploded.
        level_stats_df = (
            df.groupBy(*[level.alias(name) for name, level in keys.items()], "fold")
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
            .select(
                F.posexplode_outer(levels).alias("_at", "_level"),
                "fold",
                *map(quote_identifier, aggregates),
            )
        )
        if len(categorical) > 1:
            level_stats_df = level_stats_df.groupBy("_at", "_level", "fold").agg(*sums)
        checkpointed_df = checkpoint(level_stats_df)
        level_counts = {
            column: checkpointed_df.filter(F.col("_at") == i).select(
                F.col("_level").alias(column), "fold", "n", "positives"
            )
            for i, column in enumerate(categorical)
        }
        # Each categorical column's counts cover all rows, so fold totals only need the first one.
        fold_stats_df = (
            checkpointed_df.filter("coalesce(_at, 0) = 0").groupBy("fold").agg(*sums)
        )
        return cls(
            level_counts, fold_stats_df.toArrow().to_pandas().set_index("fold"), numeric
        )

    def total(self, name: str) -> float:
        return float(self.folds[name].sum())

    def treatment(self) -> Treatment:
        valid_counts = {
            column: self.total(f"{column}_known") for column in self.numeric
        }
        means = {
            column: self.total(f"{column}_sum") / max(n, 1)
            for column, n in valid_counts.items()
        }
        incomplete = [
            column for column, n in valid_counts.items() if n < self.total("n")
        ]
        levels = {column: self._level_codes(column) for column in self.cells}
        frequent = {
            column: _frequent_levels(lookup) for column, lookup in levels.items()
        }
        return Treatment(means, incomplete, frequent, levels)

    def out_of_fold_codes(self, column: str) -> Lookup:
        oof_totals = self.folds.sum() - self.folds
        base_rate = F.lit(None).cast("double")
        for fold, rate in (
            oof_totals["positives"] / oof_totals["n"].clip(lower=1)
        ).items():
            base_rate = F.when(F.col("fold") == fold, rate).otherwise(base_rate)

        level_window = Window.partitionBy(column)
        oof_counts = [
            F.sum(name).over(level_window) - F.col(name) for name in ("positives", "n")
        ]
        codes = {
            "prevalence_code": F.sum("n").over(level_window) / self.total("n"),
            "logit_code": _logit_code(*oof_counts, base_rate),
        }
        return Lookup.of(self.cells[column].withColumns(codes), [column, "fold"])

    def _level_codes(self, column: str) -> Lookup:
        base_rate = self.total("positives") / max(self.total("n"), 1)
        codes_df = (
            self.cells[column]
            .groupBy(column)
            .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
            .withColumn("prevalence_code", F.col("n") / self.total("n"))
            .withColumn(
                "logit_code",
                _logit_code(F.col("positives"), F.col("n"), F.lit(base_rate)),
            )
        )
        return Lookup.of(codes_df, [column])


def _frequent_levels(lookup: Lookup) -> list[Level]:
    frequent_df = lookup.frame.filter(
        F.col("prevalence_code") >= FREQUENT_LEVEL_THRESHOLD
    ).select(*lookup.keys)
    return sorted(
        (row[0] for row in frequent_df.collect()), key=lambda x: (x is not None, x)
    )


def _logit_code(positives: Column, n: Column, base_rate: Column) -> Column:
    """Return the level's shift in log-odds, smoothed by one pseudo-observation at the base rate."""
    shift = logit((positives + base_rate) / (n + 1)) - logit(base_rate)
    return snap_to_zero(zero_if_null(shift), 1e-12)


def _cast_to_string(df: DataFrame, categorical: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: F.col(quote_identifier(name)).cast("string") for name in categorical}
    )


def _impute(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    finite_values = {column: finite_or_null(column) for column in means}
    return df.withColumns(
        {
            column: F.coalesce(value, F.lit(means[column]))
            for column, value in finite_values.items()
        }
        | {
            f"{column}_is_bad": flag(value.isNull())
            for column, value in finite_values.items()
        }
    )


def _add_codes(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    for column, lookup in lookups.items():
        df = (
            lookup.select(*_CODES)
            .join(df, match_nulls=True, share="prevalence_code")
            .withColumns({f"{column}_{code}": zero_if_null(code) for code in _CODES})
            .drop(*_CODES)
        )
    return df
