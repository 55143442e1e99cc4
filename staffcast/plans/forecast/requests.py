"""Forecast and backtest department headcount requests at 30-, 60- and 90-day horizons."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions.numbers import array_sum, sigmoid
from staffcast.functions.periods import add_months
from staffcast.models.linear import LinearModel, fit_linear
from staffcast.operators import metrics
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.ordering import add_row_numbers
from staffcast.operators.reshape import stack_records
from staffcast.plans.panel.features import feature_set, build_filtered_panel
from staffcast.plans.panel.labels import forecast_labels
from staffcast.plans.panel.panel import BASE_FEATURES
from staffcast.sources.scratch import checkpoint, new_scratch_path
from staffcast.sources.tables import Inputs, write_table
from staffcast.study import DEFAULT_STUDY, HORIZON_MONTHS, KEYS, LEAD_LABELS, Study

RIDGE_PER_ROW = 0.1
"""A strong L2 penalty, because the series derived from a base feature are highly collinear."""


def build_log_scaled_features(
    panel: DataFrame,
    windows: Sequence[int],
    look_ahead: bool = True,
    series: Sequence[str] | None = None,
) -> tuple[FeatureSet, DataFrame]:
    """Return a panel's signed-log feature set and its checkpointed `features` vectors.

    Missing values become 0. Sums differ by orders of magnitude across departments, so without
    scaling the largest departments would dominate every coefficient.
    """

    def signed_log(values: np.ndarray) -> np.ndarray:
        return np.copysign(np.log1p(np.abs(values)), values)

    features = feature_set(
        panel,
        windows,
        look_ahead,
        series=series,
        change=signed_log,
        zero_if_missing=True,
    )
    return features, checkpoint(
        features.to_vectors().withColumnRenamed("values", "features")
    )


def fit_panel_models(
    vectors: DataFrame, n_features: int, n_rows: int, labels: Sequence[Column]
) -> list[LinearModel]:
    return fit_linear(vectors, n_features, labels, ridge=RIDGE_PER_ROW * n_rows)


def forecast_requests(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank departments by request probability 30, 60 and 90 days after the last panel month.

    The result is also written to `forecast`.
    """
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    vectors, models = _fit_horizon_models(
        spark, data, study, study.last_month, look_ahead=True
    )
    per_horizon = {
        days: [
            F.lit(add_months(study.last_month, HORIZON_MONTHS[days])).alias(
                "forecast_pd"
            ),
            model.probability().alias("probability"),
        ]
        for days, model in models.items()
    }
    latest = vectors.filter(F.col("post_pd") == study.last_month)
    forecast = latest.select("dept", stack_records(per_horizon, "horizon"))
    ranked = add_row_numbers(
        forecast, _order_by_probability_desc(), "rank_no", by=["horizon"]
    )
    return write_table(ranked, f"{output_dir}/forecast")


def forecast_reasons(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY, *, top: int = 3
) -> DataFrame:
    """Return the top base features for each forecast, ranked by absolute contribution.

    `contribution` is the amount a base feature's series add to the log-odds, relative to the
    average department-month, whose predicted probability is `base_probability`. Adding all
    contributions to the baseline log-odds reproduces `probability` from `forecast_requests`.
    """
    vectors, models = _fit_horizon_models(
        spark, data, study, study.last_month, look_ahead=True
    )
    per_horizon = {
        days: [
            model.probability().alias("probability"),
            sigmoid(F.lit(float(model.intercept))).alias("base_probability"),
            model.terms().alias("terms"),
        ]
        for days, model in models.items()
    }
    n_series = len(_average_series_names(study))

    def build_reason(base_feature: Column, index: Column) -> Column:
        contribution = array_sum(F.slice("terms", index * n_series + 1, n_series))
        return F.struct(
            (-F.abs(contribution)).alias("order"),
            base_feature.alias("base_feature"),
            contribution.alias("contribution"),
        )

    top_reasons = F.slice(
        F.sort_array(F.transform(F.lit(list(BASE_FEATURES)), build_reason)), 1, top
    )
    forecast_columns = ["dept", "horizon", "probability", "base_probability"]
    return (
        vectors.filter(F.col("post_pd") == study.last_month)
        .select("dept", stack_records(per_horizon, "horizon"))
        .select(*forecast_columns, F.posexplode(top_reasons).alias("at", "reason"))
        .selectExpr(
            *forecast_columns,
            "at + 1 AS rank_no",
            "reason.base_feature",
            "reason.contribution",
        )
    )


def forecast_backtest(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Return forecasts and actuals for the holdout months, without look-ahead bias.

    Gaps are forward-filled and holdout labels are excluded from training. AUC, log loss,
    precision, recall and F1 for each horizon are written to `backtest_metrics`.
    """
    output_dir = output_dir or new_scratch_path(spark, "backtest")
    forecasts = _build_holdout_forecasts(spark, data, study)
    backtest_metrics = metrics.evaluate(
        forecasts, "probability", "actual", by=["horizon"]
    )
    write_table(backtest_metrics, f"{output_dir}/backtest_metrics")
    return forecasts


def forecast_hit_rates(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    n_bands: int = 10,
) -> DataFrame:
    """Compute lift and cumulative gains for the backtest's department ranking.

    Each holdout month's ranking is split into equal-sized bands, with band 1 ranked highest.
    `share_caught` is the cumulative share of requests in a band and all bands above it.
    Compare `mean_probability` with `request_rate` to check calibration.
    """
    forecasts = _build_holdout_forecasts(spark, data, study)
    ranked = add_row_numbers(
        forecasts,
        _order_by_probability_desc(),
        "rank_no",
        ["horizon", "post_pd"],
        "size",
    )
    horizon_window = Window.partitionBy("horizon")
    total_requests = F.sum("requests").over(horizon_window)
    cumulative_requests = F.sum("requests").over(horizon_window.orderBy("band_no"))
    return (
        ranked.groupBy(
            "horizon", F.expr(f"int((rank_no - 1) * {n_bands} DIV size + 1) AS band_no")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("actual").alias("requests"),
            F.avg("probability").alias("mean_probability"),
            F.avg("actual").alias("request_rate"),
        )
        .withColumn(
            "lift",
            F.try_divide(
                "request_rate", total_requests / F.sum("n").over(horizon_window)
            ),
        )
        .withColumn("share_caught", F.try_divide(cumulative_requests, total_requests))
    )


def baseline_forecast_metrics(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate a baseline that uses each department's request rate to date as its forecast."""
    expanding_window = Window.partitionBy("dept").orderBy("post_pd")
    outcomes = {
        days: [F.col(label).alias("actual")] for days, label in LEAD_LABELS.items()
    }
    split = F.when(F.col("post_pd") < study.holdout_from, "train").otherwise("test")
    forecasts = (
        forecast_labels(spark, data, study)
        .withColumn("rate", F.avg("target").over(expanding_window))
        .select("rate", split.alias("split"), stack_records(outcomes, "horizon"))
    )
    baseline_metrics = metrics.evaluate(
        forecasts, "rate", "actual", by=["horizon", "split"]
    )
    return baseline_metrics.drop("precision", "recall", "f1")


def _order_by_probability_desc() -> list[Column]:
    return [F.desc("probability"), F.asc("dept")]


def _build_holdout_forecasts(
    spark: SparkSession, data: Inputs, study: Study
) -> DataFrame:
    cutoff_month = add_months(study.holdout_from, -1)
    vectors, models = _fit_horizon_models(
        spark, data, study, cutoff_month, look_ahead=False
    )
    per_horizon = {
        days: [
            F.col(LEAD_LABELS[days]).alias("actual"),
            model.probability().alias("probability"),
        ]
        for days, model in models.items()
    }
    holdout = vectors.filter(F.col("post_pd") >= study.holdout_from)
    forecasts = holdout.select(*KEYS, stack_records(per_horizon, "horizon"))
    return checkpoint(forecasts.dropna(subset=["actual"]))


def _average_series_names(study: Study) -> list[str]:
    """Return the names of the running and moving average series used for each base feature.

    On the log scale, a linear model captures their ratios implicitly. Their differences and signs
    are excluded because they lowered backtest AUC by about 0.01 at every horizon.
    """
    return ["total", *(f"mav_{window}" for window in study.windows)]


def _fit_horizon_models(
    spark: SparkSession, data: Inputs, study: Study, cutoff_month: int, look_ahead: bool
) -> tuple[DataFrame, dict[int, LinearModel]]:
    """Fit one ridge logistic regression per horizon on requests up to `cutoff_month`, inclusive."""
    panel = build_filtered_panel(spark, data, study, BASE_FEATURES, with_leads=True)
    features, vectors = build_log_scaled_features(
        panel, study.windows, look_ahead, _average_series_names(study)
    )
    labels = [
        F.when(
            F.col("post_pd") <= add_months(cutoff_month, -months),
            F.col(LEAD_LABELS[days]),
        )
        for days, months in HORIZON_MONTHS.items()
    ]
    models = fit_panel_models(vectors, len(features.names), features.n_rows, labels)
    return vectors, dict(zip(HORIZON_MONTHS, models))
