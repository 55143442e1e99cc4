"""Trend features: gap filling, running and rolling averages, and trends for each base feature."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staffcast.concurrency import run_concurrently
from staffcast.functions.numbers import finite_or_null
from staffcast.functions.text import quote_identifier
from staffcast.limits import estimate_series_partitions, estimate_partitions
from staffcast.operators.feature_set import PART, FeatureSet, pack
from staffcast.operators.reshape import stack
from staffcast.operators.series import add_trends, densify, fill_gaps, trend_columns
from staffcast.operators.wide_series import WideSeries
from staffcast.plans.intake.productivity import read_clean
from staffcast.plans.panel.labels import (
    add_lead_labels,
    horizon_labels,
    read_department_list,
)
from staffcast.plans.panel.panel import (
    BASE_FEATURES,
    LABELLED_KEYS_SCHEMA,
    PANEL_FILE,
    PANEL_SCHEMA,
    ROW_COUNT,
    build_panel,
    build_labelled_panel,
)
from staffcast.sources.scratch import checkpoint, checkpoint_and_count, new_scratch_path
from staffcast.sources.stage_files import CSV, StageFiles
from staffcast.sources.tables import Inputs, read_table
from staffcast.study import DEFAULT_STUDY, KEYS, LABELS, LEAD_LABELS, Study

log = logging.getLogger(__name__)

FEATURE_FILE = "features"
STAFFING_FEATURE = "provider_clinical_fte_sum"
STAFFING_WINDOW = 3


def series_suffixes(windows: Sequence[int]) -> dict[str, str]:
    """Map each long-format series column to the suffix appended to its base feature's name."""
    return {"value": "", **{column: f"_{column}" for column in trend_columns(windows)}}


def derive_series(
    panel: DataFrame,
    entity: str,
    base_features: Sequence[str],
    windows: Sequence[int],
    look_ahead: bool = True,
) -> DataFrame:
    """Unpivot a dense panel to one row per entity, month and base feature, and add all series."""
    id_columns = [column for column in panel.columns if column not in base_features]
    # Sorting on a leading integer hash is much faster than on names with common prefixes.
    keys = ["_feature_hash", "feature", entity]
    series = (
        panel.sortWithinPartitions(entity, "post_pd")
        .select(*id_columns, stack(base_features, "feature"))
        .withColumn("_feature_hash", F.hash("feature"))
    )
    filled_df = fill_gaps(series, keys, "post_pd", look_ahead).drop("gap")
    return add_trends(filled_df, keys, "post_pd", windows).drop("_feature_hash")


def drop_excluded(
    spark: SparkSession, data: Inputs, study: Study, df: DataFrame
) -> DataFrame:
    """Drop the departments excluded by the study or by the manually maintained list."""
    included_df = df.filter(~F.col("dept").isin(*study.excluded_departments))
    return included_df.join(
        read_department_list(spark, data, "excluded"), "dept", "anti"
    )


def drop_empty_departments(panel: DataFrame) -> DataFrame:
    """Drop the departments that have no productivity data in any month."""
    months_with_data = F.count(ROW_COUNT).over(Window.partitionBy("dept"))
    return (
        panel.withColumn("_months", months_with_data)
        .filter("_months > 0")
        .drop("_months")
    )


def build_filtered_panel(
    spark: SparkSession,
    data: Inputs,
    study: Study,
    base_features: Sequence[str] = (),
    *,
    with_leads: bool = False,
) -> DataFrame:
    """Return the keys, labels and given base features, omitting excluded and empty departments.

    Departments are filtered and labelled before the feature join, while the rows are still narrow.
    Callers that read the result more than once should checkpoint it.
    """
    productivity = read_clean(spark, data).filter(
        study.calendar.contains(F.col("post_pd"))
    )
    labels = horizon_labels(spark, data, study)
    included_df = drop_excluded(
        spark, data, study, add_lead_labels(labels) if with_leads else labels
    )
    eligible_df = included_df.join(
        productivity.select("dept").distinct(), "dept", "semi"
    )
    panel = build_labelled_panel(
        spark, data, study, base_features, labels=eligible_df, read_once=True
    )
    lead_columns = LEAD_LABELS.values() if with_leads else ()
    return panel.selectExpr(*KEYS, *LABELS, *base_features, *lead_columns)


def derive_department_series(
    panel: DataFrame, windows: Sequence[int], look_ahead: bool = True
) -> tuple[DataFrame, int]:
    """Return the series of every base feature in a panel, along with the panel's row count."""
    base_features = [column for column in panel.columns if column in BASE_FEATURES]
    checkpointed_df, n_rows = checkpoint_and_count(panel)
    partitioned_df = _repartition_by_department(
        checkpointed_df, n_rows * len(base_features), len(series_suffixes(windows))
    )
    return (
        derive_series(partitioned_df, "dept", base_features, windows, look_ahead),
        n_rows,
    )


def feature_set(
    panel: DataFrame,
    windows: Sequence[int],
    look_ahead: bool = True,
    *,
    series: Sequence[str] | None = None,
    change: Callable[[np.ndarray], np.ndarray] | None = None,
    zero_if_missing: bool = False,
) -> FeatureSet:
    """Derive the given `series` (all by default) from each base feature in a panel.

    Only the panel is checkpointed. Each pass recomputes the features and applies `change` to them.
    """
    base_features = tuple(column for column in panel.columns if column in BASE_FEATURES)
    suffixes = series_suffixes(windows)
    series = list(series or suffixes)
    wide_series = WideSeries(
        "dept",
        "post_pd",
        base_features,
        series,
        windows,
        look_ahead,
        change,
        zero_if_missing,
    )
    checkpointed_df, n_rows = checkpoint_and_count(panel)
    # Per-feature counts are fastest on large partitions, whereas full row vectors need small ones.
    n_partitions = estimate_partitions(
        panel.sparkSession, n_rows * len(base_features) * len(series)
    )
    partitioned_df = checkpointed_df.repartitionByRange(n_partitions, "dept")
    return FeatureSet(
        wide_series.by_column(partitioned_df),
        base_features,
        tuple(suffixes[name] for name in series),
        n_rows,
        vectors=wide_series.by_row(
            _repartition_by_department(
                checkpointed_df, n_rows * len(base_features), len(series)
            )
        ),
        expansion=wide_series.column_expansion(partitioned_df),
    )


def features_from_file(files: StageFiles, data: Inputs, study: Study) -> FeatureSet:
    """Derive all features from the panel file, parsing it only once."""
    raw_panel = files.read(PANEL_FILE, PANEL_SCHEMA).selectExpr(
        *KEYS, *LABELS, *BASE_FEATURES
    )
    panel = checkpoint(_restore_empty_dept(raw_panel))
    eligible_df = drop_empty_departments(drop_excluded(files.spark, data, study, panel))
    missing_counts, (series, n_rows) = run_concurrently(
        files.spark,
        count_missing_months(panel).first,
        lambda: derive_department_series(eligible_df, study.windows),
    )
    log.info(
        "%s is missing in %d months, and in %d after interpolation",
        ROW_COUNT,
        *missing_counts,
    )
    return FeatureSet.from_long(
        series, BASE_FEATURES, series_suffixes(study.windows), n_rows
    )


def to_wide_features(features: FeatureSet) -> DataFrame:
    return features.to_wide(_is_trend)


def write_features(files: StageFiles, data: Inputs, study: Study) -> None:
    """Read the panel file and overwrite the wide feature file."""
    files.write(
        FEATURE_FILE,
        to_wide_features(_sort_by_keys(features_from_file(files, data, study))),
    )


def read_features(files: StageFiles, names: Sequence[str] | None = None) -> FeatureSet:
    """Read features from the wide file, defaulting to all columns except keys and labels.

    The result is not checkpointed, so each pass parses the file again.
    """
    required_fields = [
        LABELLED_KEYS_SCHEMA,
        *(f"{quote_identifier(name)} double" for name in names or ()),
    ]
    wide_df = files.read(FEATURE_FILE, ", ".join(required_fields), further=DoubleType())
    names = names or [
        column for column in wide_df.columns if column not in (*KEYS, *LABELS)
    ]
    with_split_id = wide_df.withColumn(
        PART, F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    )
    packed_df = _restore_empty_dept(pack(with_split_id, names, (*KEYS, *LABELS, PART)))
    return FeatureSet(packed_df, ("",), tuple(names))


def count_missing_months(panel: DataFrame) -> DataFrame:
    """Count the months with a null row count, before and after interpolation."""
    counts = panel.select(*KEYS, F.col(ROW_COUNT).alias("value"))
    return fill_gaps(counts, ["dept"], "post_pd").selectExpr(
        "count(gap) AS before", "count(*) - count(value) AS after"
    )


def engineer_features(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
    file_format: str = CSV,
) -> DataFrame:
    """Fill the panel's gaps and derive running, rolling and trend series from each base feature.

    Writes the panel and the wide feature table, as gzipped CSV by default, and returns the same
    features with one row per department, month and base feature. `study` sets the windows and
    exclusions.
    """
    files = StageFiles(
        spark, output_dir or new_scratch_path(spark, "features"), file_format
    )
    files.write(PANEL_FILE, build_panel(spark, data, study))
    vectors = _sort_by_keys(features_from_file(files, data, study)).transform(
        checkpoint
    )
    files.write(FEATURE_FILE, to_wide_features(vectors))

    columns = list(series_suffixes(study.windows))
    feature_structs = F.transform(
        F.lit(list(BASE_FEATURES)),
        lambda feature, i: F.struct(
            feature, F.slice("values", i * len(columns) + 1, len(columns))
        ),
    )
    series = [
        F.get("series", i).cast("int" if _is_trend(name) else "double").alias(name)
        for i, name in enumerate(columns)
    ]
    long_df = vectors.frame.select(
        *KEYS, *LABELS, F.inline(feature_structs).alias("feature", "series")
    )
    return long_df.select(*KEYS, "feature", *LABELS, *series)


def features_long(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Unpivot the panel to one row per department, month and base feature, without filling gaps."""
    panel = build_panel(spark, data, study)
    return panel.select(*KEYS, *LABELS, stack(BASE_FEATURES, "feature"))


def interpolate_panel(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each null cell of the panel with its gap type and imputed value."""
    return find_panel_gaps(*checkpoint_and_count(build_panel(spark, data, study)))


def find_panel_gaps(panel: DataFrame, n_rows: int) -> DataFrame:
    partitioned_df = _repartition_by_department(panel, n_rows * len(BASE_FEATURES))
    series = partitioned_df.select(*KEYS, stack(BASE_FEATURES, "feature"))
    filled_df = fill_gaps(series, ["feature", "dept"], "post_pd")
    return filled_df.dropna(subset=["gap"]).select(*KEYS, "feature", "gap", "value")


def derive_staffing_series(panel: DataFrame) -> DataFrame:
    """Derive the staffing trend from a dense panel with `target` and the summed clinical FTE."""
    staffing = panel.select(*KEYS, "target", F.col(STAFFING_FEATURE).alias("value"))
    filled_df = fill_gaps(staffing, ["dept"], "post_pd").drop("gap")
    trends = add_trends(filled_df, ["dept"], "post_pd", [STAFFING_WINDOW])
    return trends.withColumnRenamed("value", "fte")


def staffing_trend(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the request label and recent versus average staffing per department and month."""
    return derive_staffing_series(
        build_filtered_panel(spark, data, study, [STAFFING_FEATURE])
    )


def provider_trend_features(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    amounts: Sequence[str] = ("provider_clinical_fte", "wrvus"),
) -> DataFrame:
    """Derive trend series per provider, summing `amounts` across the provider's departments."""
    productivity = read_table(spark, data, "provider_productivity").filter(
        F.isnotnull("provider_number") & study.calendar.contains(F.col("post_pd"))
    )
    (n_providers,) = productivity.select(
        F.approx_count_distinct("provider_number")
    ).first()
    n_partitions = estimate_series_partitions(
        spark, n_providers * len(study.calendar.periods) * len(amounts)
    )
    monthly_totals = (
        productivity.groupBy("provider_number", "post_pd")
        .agg(*[F.sum(finite_or_null(amount)).alias(amount) for amount in amounts])
        .repartition(n_partitions, "provider_number")
    )
    panel = densify(monthly_totals, ["provider_number"], "post_pd", study.calendar)
    return derive_series(panel, "provider_number", amounts, study.windows)


def _repartition_by_department(
    panel: DataFrame, n_series_rows: int, n_series: int = 1
) -> DataFrame:
    """Range-partition a checkpointed panel by department so tasks can sort their series in memory.

    The shuffle happens before the rows are expanded, and later windows need no further shuffle.
    """
    spark = panel.sparkSession
    min_partitions = estimate_partitions(spark, n_series_rows * n_series)
    return panel.repartitionByRange(
        max(estimate_series_partitions(spark, n_series_rows), min_partitions), "dept"
    )


def _sort_by_keys(features: FeatureSet) -> FeatureSet:
    """Return one row per department-month, sorted within partitions so screening needs no sort."""
    return features.as_one_stem().transform(lambda df: df.sortWithinPartitions(*KEYS))


def _restore_empty_dept(df: DataFrame) -> DataFrame:
    """Restore empty `dept` strings that CSV reads as null. This is safe as keys are never null."""
    return df.fillna({"dept": ""})


def _is_trend(feature: str) -> bool:
    return feature.endswith("_trend")
