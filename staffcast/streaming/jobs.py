"""Streaming jobs. Each processes its feed and returns its output table.

Without a `feed`, a job backfills from the table in `data`. Call it again with the same
`output_dir` to resume. There are no watermarks, because rows can arrive many months late and must
still be counted. State therefore grows by a few sums per department-month and, for exact request
counts, by one entry per request id. It is stored in RocksDB on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.periods import is_period, to_period
from staffcast.models.classifier import Classifier
from staffcast.operators.dedup import drop_duplicates_within_batches, get_latest_records
from staffcast.operators.joins import Lookup
from staffcast.operators.reshape import stack_records
from staffcast.operators.rollup import MERGEABLE_STATISTICS, statistic
from staffcast.plans.classifier.fitting import SCORING_TREES, TrainingSet
from staffcast.plans.classifier.training import ROW_KEYS, labelled_providers
from staffcast.plans.classifier.variables import split_by_time, get_predictors
from staffcast.plans.intake.productivity import MEASURES, clean
from staffcast.plans.intake.registry import (
    LOOKUP_SCHEMA,
    RECENCY_COLUMNS,
    extract_provider_records,
    is_valid_npi,
)
from staffcast.plans.panel.features import (
    STAFFING_FEATURE,
    drop_excluded,
    derive_staffing_series,
)
from staffcast.plans.panel.labels import add_target, collect_request_months
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import Inputs
from staffcast.streaming.feeds import Feed, StreamJob, await_termination
from staffcast.study import DEFAULT_STUDY, KEYS, Study

_LABELS_SCHEMA = """
    dept string, post_pd int, target int, n_requests bigint, replacement_counts bigint"""
_ROLLUP_SCHEMA = """
    dept string, post_pd int, measure string, n_rows bigint,
    mean double, sum double, min double, max double, std double"""
_LOOKUP_SCHEMA = f"{LOOKUP_SCHEMA}, response_id bigint, fetched_at timestamp_ntz"
_TREND_SCHEMA = """
    dept string, post_pd int, target int, fte double, total double,
    mav_3 double, mav_3_vs_total double, mav_3_trend int"""


def stream_request_labels(
    spark: SparkSession,
    data: Inputs,
    *,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert monthly labels and request counts, deduplicating redelivered requests."""
    job = StreamJob.open(spark, data, "hiring_requests", output_dir, feed)
    requests_df = job.rows.withColumn("post_pd", to_period("date_created")).dropna(
        subset=list(KEYS)
    )
    deduplicated_df = drop_duplicates_within_batches(
        requests_df.select(*KEYS, "request_id")
    ).dropDuplicates()
    counts_df = (
        deduplicated_df.unionByName(
            requests_df.select(*KEYS, "replacement"), allowMissingColumns=True
        )
        .groupBy(*KEYS)
        .agg(
            F.count("request_id").alias("n_requests"),
            F.count("replacement").alias("replacement_counts"),
        )
    )
    table = job.table("request_labels", _LABELS_SCHEMA, KEYS)
    await_termination(job.upsert(counts_df.withColumn("target", F.lit(1)), table))
    return table.read()


def stream_clean_productivity(
    spark: SparkSession,
    data: Inputs,
    *,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append cleaned rows partitioned by month; route rows with invalid keys to `quarantine`."""
    job = StreamJob.open(spark, data, "provider_productivity", output_dir, feed)
    has_valid_keys = F.isnotnull("dept_name") & is_period(F.col("post_pd"))
    cleaned_df = clean(job.rows.filter(has_valid_keys))
    await_termination(
        job.append(cleaned_df, "productivity", partition_by=["post_pd"]),
        job.append(job.rows.filter(~has_valid_keys), "quarantine"),
    )
    return job.read("productivity", like=cleaned_df)


def stream_department_rollup(
    spark: SparkSession,
    data: Inputs,
    *,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert monthly statistics for each department and measure."""
    job = StreamJob.open(spark, data, "provider_productivity", output_dir, feed)
    stats_by_measure = {
        measure: [
            F.expr(f"{measure}_{name} AS {name}") for name in MERGEABLE_STATISTICS
        ]
        for measure in MEASURES
    }
    rollup_df = (
        clean(job.rows)
        .dropna(subset=list(KEYS))
        .groupBy(*KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *[statistic(m, s) for m in MEASURES for s in MERGEABLE_STATISTICS],
        )
        .select(*KEYS, "n_rows", stack_records(stats_by_measure, "measure"))
    )
    table = job.table("department_rollup", _ROLLUP_SCHEMA, [*KEYS, "measure"])
    await_termination(job.upsert(rollup_df, table))
    return table.read()


def stream_registry_upsert(
    spark: SparkSession,
    data: Inputs,
    *,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert into the provider lookup. Stale or malformed responses never overwrite a row."""
    job = StreamJob.open(spark, data, "registry_responses", output_dir, feed)
    valid_df = extract_provider_records(
        job.rows.filter(is_valid_npi("requested_npi"))
    ).dropna(subset=["npi"])
    table = job.table(
        "provider_lookup", _LOOKUP_SCHEMA, ["npi"], precedence=RECENCY_COLUMNS
    )
    await_termination(
        job.upsert(
            valid_df,
            table,
            lambda batch_df: get_latest_records(batch_df, ["npi"], RECENCY_COLUMNS),
        )
    )
    return table.read().drop("fetched_at")


def stream_staffing_trend(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert each department's staffing trend, recomputing all months affected by late data.

    State is one running sum per department and month. Each micro-batch emits the sums of the
    departments it updated, and their series are recomputed. Labels are read once at startup.
    """
    job = StreamJob.open(spark, data, "provider_productivity", output_dir, feed)
    calendar = study.calendar
    request_months_df = collect_request_months(spark, data, calendar)
    department_lookup = Lookup.of(
        drop_excluded(spark, data, study, request_months_df), ["dept"]
    )
    monthly_sums_sql = ", ".join(
        f"{month}, sum(if(post_pd = {month}, coalesce(provider_clinical_fte, 0), NULL))"
        for month in calendar.periods
    )
    staffing_df = (
        clean(job.rows)
        .filter(F.isnotnull("dept") & calendar.contains(F.col("post_pd")))
        .groupBy("dept")
        .agg(F.expr(f"map({monthly_sums_sql}) AS by_month"))
    )

    def recompute_trend(batch_df: DataFrame) -> DataFrame:
        # Checkpoint first so that state is updated even if the join skips reading the batch.
        updated_df = department_lookup.join(checkpoint(batch_df), "inner")
        monthly_fte = F.explode("by_month").alias("post_pd", STAFFING_FEATURE)
        return derive_staffing_series(
            add_target(updated_df.select("dept", "requested", monthly_fte), calendar)
        )

    table = job.table("staffing_trend", _TREND_SCHEMA, KEYS)
    await_termination(job.upsert(staffing_df, table, recompute_trend))
    return table.read()


def stream_scoring(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    classifier_dir: str | None = None,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Score each incoming row with a saved classifier and append the result to `row_scores`.

    Without a `classifier_dir`, the first run fits a classifier on the pre-holdout months and saves
    it to `<output_dir>/classifier` before the stream starts. The stream itself never refits.
    """
    job = StreamJob.open(spark, data, "provider_productivity", output_dir, feed)
    model_path = classifier_dir or f"{job.output_dir}/classifier"
    if classifier_dir is None and not Classifier.is_saved(spark, model_path):
        train_df, _ = split_by_time(labelled_providers(spark, data, study), study)
        TrainingSet.of(train_df, get_predictors(study)).fit(SCORING_TREES).save(
            spark, model_path
        )
    predictions_df = Classifier.load(spark, model_path).predict(clean(job.rows))
    scores_df = predictions_df.select(*ROW_KEYS, "probability", "prediction")
    await_termination(job.append(scores_df, "row_scores"))
    return job.read("row_scores", like=scores_df)
