"""Evaluate individual provider measures as predictors of request months, over all provider rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.models.trees import fit_trees
from staffcast.operators import metrics
from staffcast.operators.feature_set import FeatureSet
from staffcast.operators.tally import FrequencyTable, count_values
from staffcast.plans.classifier.training import labelled_providers
from staffcast.plans.intake.productivity import MEASURES
from staffcast.sources.tables import Inputs
from staffcast.study import DEFAULT_STUDY, Study

SLOT_UTILISATION = "percentage_completed_slots_available"


def roc_curve(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    score: str = SLOT_UTILISATION,
) -> DataFrame:
    """Compute the full ROC curve of one measure, with a point for every distinct value."""
    return metrics.roc_curve(labelled_providers(spark, data, study), score, "target")


def approx_roc_curve(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute an approximate 101-point ROC curve, small enough to plot, for every measure."""
    labelled_df = labelled_providers(spark, data, study)
    curves = metrics.approximate_roc_curves(labelled_df, MEASURES, "target")
    return curves.withColumnRenamed("score", "measure")


def classification_metrics(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    score: str = SLOT_UTILISATION,
) -> DataFrame:
    """Compute a measure's confusion matrix, precision, recall and F1 at thresholds of 5% to 95%."""
    labelled_df = labelled_providers(spark, data, study)
    return metrics.confusion_by_threshold(
        labelled_df, score, "target", range(5, 100, 5)
    )


def measure_auc(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each measure's exact ROC AUC. Below 0.5 means lower values predict requests."""
    auc_df = metrics.feature_auc(_count_measure_values(spark, data, study))
    return auc_df.selectExpr("feature AS measure", "positives", "negatives", "auc")


def provider_measure_trees(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a depth-3 decision tree per measure to predict request months, and return the leaves."""
    leaves = fit_trees(_count_measure_values(spark, data, study)).leaves()
    return leaves.drop("label").withColumnRenamed("feature", "measure")


def _count_measure_values(
    spark: SparkSession, data: Inputs, study: Study
) -> FrequencyTable:
    labelled_df = labelled_providers(spark, data, study)
    return count_values(
        FeatureSet.from_wide(labelled_df, MEASURES, ["target"]), ["target"]
    )
