"""Distribution profiles of features and measures: moments, percentiles, extremes and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.numbers import round_array_stably
from staffcast.operators import histograms, profiles
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.tally import count_values
from staffcast.plans.intake.productivity import MEASURES, read_clean
from staffcast.plans.panel.features import feature_set, build_filtered_panel
from staffcast.plans.panel.panel import BASE_FEATURES
from staffcast.sources.tables import Inputs
from staffcast.study import DEFAULT_STUDY, KEYS, LABELS, Study

REVIEWED_FEATURE = "provider_clinical_fte_sum_mav_3_vs_total"
REVIEWED_LABEL = "target_30"


def build_screening_features(
    spark: SparkSession,
    data: Inputs,
    study: Study,
    base_features: Sequence[str] = BASE_FEATURES,
) -> FeatureSet:
    """Build the engineered features for screening, rounded to six decimal places."""
    panel = build_filtered_panel(spark, data, study, base_features)
    return feature_set(panel, study.windows, change=round_array_stably)


def feature_profile(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the distinct count, moments and exact percentiles of each engineered feature."""
    return profiles.describe(count_values(build_screening_features(spark, data, study)))


def approx_feature_profile(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute approximate distinct counts and percentiles for each engineered feature."""
    return profiles.describe_approximately(build_screening_features(spark, data, study))


def feature_extremes(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the department and month of each feature's minimum and maximum."""
    return profiles.find_extremes(build_screening_features(spark, data, study), KEYS)


def summarise_by_class(features: FeatureSet, labels: Sequence[str]) -> DataFrame:
    summary = profiles.describe_classes(count_values(features, labels))
    return summary.drop("cardinality", "p5", "p95", "kurtosis", "skew")


def feature_class_summary(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise each feature by label and class (months with and without a request)."""
    return summarise_by_class(build_screening_features(spark, data, study), LABELS)


def class_histograms(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    label: str = REVIEWED_LABEL,
) -> DataFrame:
    """Compute each feature's histograms with ten equal-width bins over each class's own range."""
    return histograms.class_histograms(
        build_screening_features(spark, data, study), label
    )


def shared_bin_histograms(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    label: str = REVIEWED_LABEL,
) -> DataFrame:
    """Compute each feature's histograms for both classes using the negative class's bins."""
    return histograms.shared_bin_histograms(
        build_screening_features(spark, data, study), label
    )


def measure_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile each measure over all rows: null and distinct counts, moments, exact percentiles."""
    measures = _read_measures(spark, data)
    profile = profiles.describe(count_values(measures))
    n_null = (measures.n_rows - F.col("n")).alias("n_null")
    return profile.select(
        F.col("feature").alias("measure"), "n", n_null, *profile.columns[2:]
    )


def approx_measure_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Approximate each measure's distinct count and percentiles when exact ones are too costly."""
    profile = profiles.describe_approximately(_read_measures(spark, data))
    return profile.withColumnRenamed("feature", "measure")


def approx_rollup_medians(spark: SparkSession, data: Inputs) -> DataFrame:
    """Approximate each measure's median per department and month, in bounded memory per group."""
    productivity = read_clean(spark, data).dropna(subset=list(KEYS))
    return profiles.approximate_medians(productivity, KEYS, MEASURES)


def _read_measures(spark: SparkSession, data: Inputs) -> FeatureSet:
    return FeatureSet.from_wide(read_clean(spark, data), MEASURES)
