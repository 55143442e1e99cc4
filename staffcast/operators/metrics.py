"""Binary classification metrics, computed for any number of groups at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.numbers import EPSILON, zero_if_null
from staffcast.functions.sketches import quantile_sketch, sketch_quantiles
from staffcast.operators.blocks import BlockSample
from staffcast.operators.ordering import add_running_totals
from staffcast.operators.records import Record
from staffcast.operators.reshape import stack
from staffcast.operators.tally import FrequencyTable
from staffcast.operators.tree_merge import tree_aggregate

MIN_PROBABILITY = 1e-15
"""Probabilities are clipped to this lower bound when computing log loss."""

_ROC_GRID = 1000
"""Number of quantiles per class for an approximate ROC curve; points are accurate to 0.002."""


def predicted_class(probability: Column | str) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0; null if the probability is null."""
    column = F.col(probability) if isinstance(probability, str) else probability
    return (column > 0.5).cast("int")


def summed_log_loss(
    probability: Column, positives: Column, negatives: Column
) -> Column:
    """Return the total log loss of rows with the same predicted probability."""
    floor = F.lit(MIN_PROBABILITY)
    return -(
        positives * F.log(F.greatest(probability, floor))
        + negatives * F.log(F.greatest(1 - probability, floor))
    )


def add_precision_recall_f1(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from the counts `tp`, `fp` and `fn`. Undefined metrics are 0."""
    ratios = {
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return confusion_df.withColumns(
        {
            name: zero_if_null(F.expr(f"try_divide({operands})"))
            for name, operands in ratios.items()
        }
    )


def roc_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ROC curve with one point per distinct score, numbered by descending score."""
    return _rank_scores(df, score, label, by).select(
        *by,
        F.expr("points_so_far AS point_no"),
        F.expr("score AS threshold"),
        F.expr("positives_so_far AS true_positives"),
        F.expr("negatives_so_far AS false_positives"),
        F.expr("try_divide(positives_so_far, positives_total) AS tpr"),
        F.expr("try_divide(negatives_so_far, negatives_total) AS fpr"),
    )


def evaluate(
    df: DataFrame, probability: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact AUC, log loss, probability range, and precision/recall/F1 at threshold 0.5."""
    negatives_below = "negatives_total - negatives_so_far + negatives / 2"
    n_pairs = "double(sum(positives)) * sum(negatives)"
    loss = summed_log_loss(F.col("score"), F.col("positives"), F.col("negatives"))
    grouped = _rank_scores(df, probability, label, by).groupBy(*by)
    summary_df = grouped.agg(
        F.expr("sum(positives + negatives) AS n"),
        F.expr("sum(positives) AS positives"),
        F.expr(f"try_divide(sum(positives * ({negatives_below})), {n_pairs}) AS auc"),
        (F.sum(loss) / F.expr("sum(positives + negatives)")).alias("logloss"),
        F.expr("min(score) AS min_prob"),
        F.expr("max(score) AS max_prob"),
        F.expr("sum(if(score > 0.5, positives, 0)) AS tp"),
        F.expr("sum(if(score > 0.5, negatives, 0)) AS fp"),
        F.expr("sum(if(score > 0.5, 0, positives)) AS fn"),
    )
    return add_precision_recall_f1(summary_df).drop("tp", "fp", "fn")


def confusion_by_threshold(
    df: DataFrame, score: str, label: str, threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1, predicting 1 above each threshold."""
    sorted_percents = sorted(threshold_percents)
    band_sql = " + ".join(
        f"int(score > {percent / 100}D)" for percent in sorted_percents
    )
    band_counts_df = _count_classes(
        _select_scored_rows(df, score, label), [F.expr(f"{band_sql} AS band")]
    )
    cell_templates = {
        "tp": "if(band > {}, positives, 0)",
        "fp": "if(band > {}, negatives, 0)",
        "fn": "if(band > {}, 0, positives)",
        "tn": "if(band > {}, 0, negatives)",
    }
    matrices = ", ".join(
        f"struct({percent} AS threshold_percent, "
        + ", ".join(
            f"coalesce(sum({sql.format(band)}), 0) AS {cell}"
            for cell, sql in cell_templates.items()
        )
        + ")"
        for band, percent in enumerate(sorted_percents)
    )
    confusion_df = band_counts_df.selectExpr(f"array({matrices}) AS tables").select(
        F.inline("tables")
    )
    return add_precision_recall_f1(confusion_df)


def feature_auc(frequency_table: FrequencyTable) -> DataFrame:
    """Compute class counts, exact univariate `auc` and `direction` for each feature and label.

    `direction` is the sign of the positives' mean minus the negatives' mean. It and `auc` are null
    unless both classes occur.
    """
    schema = (
        "negatives bigint, positives bigint, wins double, sum_0 double, sum_1 double"
    )
    mean_diff = "try_divide(sum(sum_1), sum(positives)) - try_divide(sum(sum_0), sum(negatives))"
    metrics_df = (
        frequency_table.map(_block_auc_terms, schema)
        .groupBy("feature", "label")
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
            F.expr(
                f"if(abs({mean_diff}) <= {EPSILON}, 0, try_cast(sign({mean_diff}) AS int)) AS direction"
            ),
        )
    )
    all_pairs_df = frequency_table.pairs().join(
        metrics_df, ["feature", "label"], "left"
    )
    return all_pairs_df.fillna(0, ["positives", "negatives"])


def approximate_roc_curves(
    df: DataFrame, scores: Sequence[str], label: str
) -> DataFrame:
    """Estimate `tpr` at each integer `fpr_percent` per score column with both classes, in one pass.

    Each class is summarized by evenly spaced quantiles from a mergeable sketch, and the curve is
    computed from those two arrays. Tied scores are linearly interpolated, as on the exact curve.
    """
    classes = ("negatives", "positives")
    probabilities = [(step + 0.5) / _ROC_GRID for step in range(_ROC_GRID)]
    long_df = df.select(F.col(label).alias("label"), stack(scores, "score"))
    sketches = {
        c: quantile_sketch(f"if(label = {y}, value, NULL)")
        for y, c in enumerate(classes)
    }
    sketches_df = tree_aggregate(long_df, ["score"], sketches)
    quantiles_df = sketches_df.withColumns(
        {c: F.expr(sketch_quantiles(c, probabilities)) for c in classes}
    ).dropna()
    target_fp = f"fpr_percent * {_ROC_GRID // 100}"
    counts = {
        f"{name}_{suffix}": F.expr(
            f"size(filter({name}, value -> value {operator} threshold))"
        )
        for name in classes
        for suffix, operator in (("above", ">"), ("tied", "="))
    }
    interpolated_tp = f"positives_above + positives_tied * ({target_fp} - negatives_above) / negatives_tied"
    tpr = f"if(fpr_percent = 100, 1D, ({interpolated_tp}) / {_ROC_GRID})"
    return (
        quantiles_df.withColumn("fpr_percent", F.expr("explode(sequence(0, 100))"))
        .withColumn(
            "threshold", F.expr(f"get(negatives, {_ROC_GRID - 1} - {target_fp})")
        )
        .withColumns(counts)
        .selectExpr("score", "fpr_percent", f"{tpr} AS tpr")
    )


def _select_scored_rows(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    # Adding 0.0 normalizes -0.0 to 0.0.
    scored_df = df.select(
        *by, (F.col(score) + 0.0).alias("score"), F.col(label).alias("_label")
    )
    return scored_df.dropna(subset=["score", "_label"])


def _count_classes(scored_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        F.expr("count_if(_label = 1) AS positives"),
        F.expr("count_if(_label = 0) AS negatives"),
    )


def _rank_scores(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    counts_df = _count_classes(
        _select_scored_rows(df, score, label, by), [*by, "score"]
    )
    points_df = counts_df.withColumn("points", F.lit(1))
    return add_running_totals(
        points_df, [F.desc("score")], ["points", "positives", "negatives"], by
    )


def _block_auc_terms(sample: BlockSample) -> Iterator[Record]:
    negatives, positives = sample.counts
    negatives_below = sample.before[0] + negatives.cumsum() - negatives / 2
    yield {
        "negatives": int(negatives.sum()),
        "positives": int(positives.sum()),
        "wins": positives @ negatives_below,
        "sum_0": negatives @ sample.values,
        "sum_1": positives @ sample.values,
    }
