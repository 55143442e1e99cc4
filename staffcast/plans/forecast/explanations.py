"""Explain headcount requests through feature importance, trends and time to request."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.concurrency import run_concurrently
from staffcast.functions.numbers import round_array_stably
from staffcast.functions.periods import month_index
from staffcast.models.boosting import TreeInput
from staffcast.operators import metrics
from staffcast.operators.reshape import stack_records
from staffcast.plans.forecast.requests import (
    build_log_scaled_features,
    fit_panel_models,
)
from staffcast.plans.panel.features import (
    derive_department_series,
    feature_set,
    build_filtered_panel,
)
from staffcast.plans.panel.labels import add_lead_labels
from staffcast.plans.panel.panel import BASE_FEATURES
from staffcast.sources.tables import Inputs, literal_table
from staffcast.study import DEFAULT_STUDY, LABELS, LEAD_LABELS, Study

# Name prefixes of the capacity and patient inflow features.
CAPACITY_FEATURES = ("post_pd_count", "provider_clinical_fte", "slots_available")
INFLOW_FEATURES = ("new_patient_appts",)
FEATURE_SETS = {
    "capacity": CAPACITY_FEATURES,
    "inflow": INFLOW_FEATURES,
    "both": CAPACITY_FEATURES + INFLOW_FEATURES,
}


def request_drivers(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    max_depth: int = 3,
    n_estimators: int = 50,
) -> DataFrame:
    """Rank base features by their share of the gain in boosted trees fitted on all features."""
    panel = build_filtered_panel(spark, data, study, BASE_FEATURES)
    features = feature_set(
        panel, study.windows, change=round_array_stably, zero_if_missing=True
    )
    model = TreeInput.of_features(features, "target").fit(max_depth, n_estimators)

    importances = [
        (
            base,
            gains.sum(),
            base + features.suffixes[gains.argmax()] if gains.any() else None,
        )
        for base, gains in zip(
            features.stems, model.importances.reshape(len(features.stems), -1)
        )
    ]
    importances.sort(key=lambda row: (-row[1], row[0]))
    return literal_table(
        spark,
        [(*row, rank) for rank, row in enumerate(importances, 1)],
        "base_feature string, importance double, top_feature string, rank_no int",
    )


def capacity_versus_inflow(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare train and holdout AUC for the capacity, patient inflow and combined feature sets.

    Each set uses the same ridge logistic regression, fitted on the months before the holdout.
    """
    base_features = [
        base for base in BASE_FEATURES if base.startswith(FEATURE_SETS["both"])
    ]
    panel = build_filtered_panel(spark, data, study, base_features)
    features, vectors = build_log_scaled_features(panel, study.windows)
    is_train = F.col("post_pd") < study.holdout_from
    indices_by_set = {
        name: [
            i
            for i, feature in enumerate(features.names)
            if feature.startswith(prefixes)
        ]
        for name, prefixes in FEATURE_SETS.items()
    }

    def fit_and_predict(indices: list[int]) -> Column:
        subset = F.expr(
            f"transform(array({', '.join(map(str, indices))}), at -> features[at])"
        )
        subset_vectors = vectors.withColumn("features", subset)
        label = F.when(is_train, F.col("target"))
        [model] = fit_panel_models(
            subset_vectors, len(indices), features.n_rows, [label]
        )
        return model.probability(subset).alias("probability")

    probabilities = run_concurrently(
        spark,
        *[
            functools.partial(fit_and_predict, indices)
            for indices in indices_by_set.values()
        ],
    )
    per_set = stack_records(
        {name: [p] for name, p in zip(indices_by_set, probabilities)}, "feature_set"
    )
    scored = vectors.select("target", is_train.alias("train"), per_set)
    split_metrics = metrics.evaluate(
        scored, "probability", "target", by=["feature_set", "train"]
    )
    feature_counts = [(name, len(indices)) for name, indices in indices_by_set.items()]
    return (
        literal_table(spark, feature_counts, "feature_set string, n_features int")
        .join(split_metrics, "feature_set", "left")
        .groupBy("feature_set", "n_features")
        .agg(
            F.expr("sum(if(train, n, 0)) AS n_train"),
            F.expr("sum(if(NOT train, n, 0)) AS n_test"),
            F.expr("max(if(train, auc, NULL)) AS train_auc"),
            F.expr("max(if(NOT train, auc, NULL)) AS test_auc"),
        )
        .withColumn("test_auc", F.when(F.isnotnull("train_auc"), F.col("test_auc")))
    )


def request_rate_by_trend(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute future request rates when a feature trends above, at or below its running average."""
    panel = add_lead_labels(
        build_filtered_panel(spark, data, study, BASE_FEATURES)
    ).drop(*LABELS)
    series, _ = derive_department_series(panel, study.windows)
    trends = {k: [F.col(f"mav_{k}_trend").alias("trend")] for k in study.windows}
    outcomes_sql = ", ".join(
        f"struct({days} AS horizon, count({label}) AS n, sum({label}) AS positives)"
        for days, label in LEAD_LABELS.items()
    )
    keys = ["base_feature", "window_months", "trend"]
    all_trends_window = Window.partitionBy("base_feature", "window_months", "horizon")
    overall_rate = F.sum("positives").over(all_trends_window) / F.sum("n").over(
        all_trends_window
    )
    return (
        series.withColumnRenamed("feature", "base_feature")
        .select(
            "base_feature",
            *LEAD_LABELS.values(),
            stack_records(trends, "window_months"),
        )
        .groupBy(*keys)
        .agg(F.expr(f"array({outcomes_sql}) AS outcomes"))
        .select(*keys, F.inline("outcomes"))
        .filter("n > 0")
        .withColumn("request_rate", F.expr("positives / n"))
        .withColumn("lift", F.try_divide("request_rate", overall_rate))
    )


def months_to_request(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY, *, window: int = 3
) -> DataFrame:
    """Summarise the months until a request after a moving average crosses its running average."""
    month = month_index(F.col("post_pd"))
    month_desc_window = Window.partitionBy("dept").orderBy(F.desc("post_pd"))
    next_request = F.min(F.when(F.col("target") == 1, month)).over(month_desc_window)
    panel = build_filtered_panel(spark, data, study, BASE_FEATURES).withColumn(
        "wait", next_request - month
    )
    trends = feature_set(panel.drop(*LABELS), [window], series=[f"mav_{window}_trend"])

    # Keep the window sort small: one row per month, with one byte per base feature.
    month_asc_window = Window.partitionBy("dept").orderBy("post_pd")
    base_feature = F.get(F.lit(list(trends.stems)), "at").alias("base_feature")
    return (
        trends.to_vectors()
        .withColumn("trends", F.col("values").cast("array<tinyint>"))
        .withColumn("earlier", F.lag("trends").over(month_asc_window))
        .select("wait", "earlier", F.posexplode("trends").alias("at", "trend"))
        .filter("trend != 0 AND trend != earlier[at]")
        .groupBy(base_feature, F.col("trend").cast("int").alias("direction"), "wait")
        .agg(F.count("*").alias("n"))
        .groupBy("base_feature", "direction")
        .agg(
            F.expr("sum(n) AS crossings"),
            F.expr("sum(if(wait IS NULL, 0, n)) AS followed"),
            F.expr(
                "try_divide(sum(n * wait), sum(if(wait IS NULL, 0, n))) AS mean_wait"
            ),
            F.expr("percentile(wait, 0.5, n) AS median_wait"),
        )
    )
