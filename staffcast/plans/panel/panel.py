"""The panel: labels and 73 base features for every department and month."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.concurrency import run_concurrently
from staffcast.functions.numbers import safe_divide
from staffcast.operators.rollup import STATISTICS, rollup
from staffcast.plans.intake.productivity import MEASURES, RATIOS, read_clean
from staffcast.plans.intake.registry import FLAGS, build_lookup, enrich, read_providers
from staffcast.plans.panel.labels import horizon_labels
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import Inputs
from staffcast.study import DEFAULT_STUDY, KEYS, LABELS, Study

ROW_COUNT = "post_pd_count"
FLAG_STATISTICS = ("sum", "mean")
BASE_FEATURES = (
    ROW_COUNT,
    *(f"{measure}_{name}" for measure in MEASURES for name in STATISTICS),
    *(f"{flag}_{name}" for flag in FLAGS for name in FLAG_STATISTICS),
)

PANEL_FILE = "panel"
LABELLED_KEYS_SCHEMA = "dept string, post_pd int, " + ", ".join(
    f"{name} int" for name in LABELS
)
PANEL_SCHEMA = ", ".join(
    [LABELLED_KEYS_SCHEMA, *(f"{name} double" for name in BASE_FEATURES)]
)


def department_rollup(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    measures: Sequence[str] = MEASURES,
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Compute the row count and each measure's statistics per department and calendar month."""
    productivity = read_clean(spark, data).filter(
        study.calendar.contains(F.col("post_pd"))
    )
    ratios = {
        name: safe_divide(*pair)
        for name, pair in RATIOS.items()
        if {name, *pair} <= set(measures)
    }
    summary = rollup(productivity, KEYS, measures, statistics, ratios)
    # Cast the count to double because gaps are interpolated later.
    cast_df = summary.withColumn("n_rows", F.expr("double(n_rows)"))
    return cast_df.withColumnRenamed("n_rows", ROW_COUNT)


def department_flag_rates(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Compute the count and share of rows with each provider flag per department and month."""
    lookup = build_lookup(spark, data) if lookup is None else lookup
    providers = read_providers(spark, data).filter(
        study.calendar.contains(F.col("post_pd"))
    )
    enriched_df = enrich(providers, lookup.select("npi", "sole_proprietor", "primary"))
    return rollup(enriched_df, KEYS, FLAGS, FLAG_STATISTICS).drop("n_rows")


def build_labelled_panel(
    spark: SparkSession,
    data: Inputs,
    study: Study,
    base_features: Collection[str] = (),
    lookup: DataFrame | None = None,
    *,
    labels: DataFrame | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Build the labelled panel with its row count and at least the given base features.

    Only the measures, statistics and tables those features depend on are used. Measures and flags
    are aggregated separately, so only four narrow columns pass through the registry join.
    The panel has the department-months of `labels`, which defaults to `horizon_labels`.

    With `read_once`, the wide measure statistics are not checkpointed. Spark then retains their
    partitioning and only moves the narrow sides of the joins.
    """
    required = [
        (m, s) for m in MEASURES for s in STATISTICS if f"{m}_{s}" in base_features
    ]
    measures = [
        measure for measure in MEASURES if any(m == measure for m, _ in required)
    ]
    statistics = [
        statistic
        for statistic in STATISTICS
        if any(s == statistic for _, s in required)
    ]
    join_keys = list(KEYS)
    labels = horizon_labels(spark, data, study) if labels is None else labels

    def aggregate_measures() -> DataFrame:
        return department_rollup(
            spark, data, study, measures=measures, statistics=statistics
        )

    if not any(feature.startswith(FLAGS) for feature in base_features):
        return labels.join(aggregate_measures(), join_keys, "left")

    # Each rollup starts with small size-estimation jobs, so build the join inputs concurrently.
    spine, measure_stats, flag_rates = run_concurrently(
        spark,
        lambda: checkpoint(labels),
        lambda: aggregate_measures() if read_once else checkpoint(aggregate_measures()),
        lambda: checkpoint(department_flag_rates(spark, data, study, lookup=lookup)),
    )
    return spine.join(measure_stats, join_keys, "left").join(
        flag_rates, join_keys, "left"
    )


def build_panel(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Build one row per department and month with four labels and 73 base features.

    In months without productivity data, all features are null, including the count and sums. If
    omitted, the provider `lookup` is built from the registry responses.
    """
    return build_labelled_panel(spark, data, study, BASE_FEATURES, lookup)
