"""Train the classifier on custom labels and predictors, defined as SQL over named tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from staffcast.functions.text import strict_cast
from staffcast.models.treatment import score_moments
from staffcast.models.tuning import Setting
from staffcast.operators import metrics
from staffcast.operators.joins import Lookup
from staffcast.operators.reshape import lower_case_names
from staffcast.plans.classifier.fitting import STANDARD_TREES, TrainingSet
from staffcast.plans.classifier.training import ROW_KEYS, ProviderLabeller
from staffcast.plans.intake.productivity import clean, clean_productivity
from staffcast.plans.intake.registry import build_lookup
from staffcast.plans.intake.requests import REQUEST_LABELS_SQL
from staffcast.sources.scratch import checkpoint, new_scratch_path
from staffcast.sources.tables import (
    Inputs,
    conform,
    literal_table,
    read_sql,
    write_table,
)
from staffcast.study import DEFAULT_STUDY, KEYS, Study

LABELS_SQL = f"""{REQUEST_LABELS_SQL}
UNION ALL
SELECT dept, NULL, 0 FROM department_lists WHERE list_name = 'extra'
"""
PROVIDERS_SQL = """
SELECT * EXCEPT (enumeration_date, last_updated), year(enumeration_date) AS enumeration_year
FROM enriched_productivity
"""
DROPPED_COLUMNS = (
    "npi",
    "provider_name",
    "gender",
    "provider_specialty",
    "provider_reporting_specialty",
    "loaded_at",
)

_SCHEMA = """
    predictor string, variable string, treatment string, correlation double, recommended boolean,
    importance double, test_auc double"""


def train_from_named_tables(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    labels_sql: str = LABELS_SQL,
    providers_sql: str = PROVIDERS_SQL,
    dropped: Sequence[str] = DROPPED_COLUMNS,
    setting: Setting = STANDARD_TREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on a query's columns, except keys and `dropped`, and report stats per derived variable.

    Both queries must return `dept` and `post_pd` (the month, as a number or string). `labels_sql`
    lists the departments and their request months; each row counts as a request unless an optional
    `target` column says otherwise. `providers_sql` returns the feature rows; raw productivity data,
    identified by `dept_name`, is cleaned first. The queries may reference session tables, input
    tables, `clean_productivity`, `registry_lookup`, and `enriched_productivity` (those two joined).

    The model is trained on the months before the holdout period, and `test_auc` is its AUC on the
    holdout provider rows. It is saved as `classifier`, alongside the `predictions` for all rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "classifier")
    labels, providers = _read_queries(spark, data, labels_sql, providers_sql)
    excluded_cols = {*KEYS, *map(str.lower, dropped)}
    predictors = [column for column in providers.columns if column not in excluded_cols]
    key_cols = [column for column in ROW_KEYS if column in providers.columns]

    calendar = study.training_calendar
    month = F.col("post_pd")
    is_request = (
        strict_cast("target", BooleanType())
        if "target" in labels.columns
        else F.lit(True)
    )
    request_months = calendar.month_set(F.when(is_request, month)).alias("requested")
    dept_requests = labels.dropna(subset=["dept"]).groupBy("dept").agg(request_months)
    providers = providers.drop(*set(providers.columns) - {*key_cols, *predictors})
    # Checkpoint so labelling, treatment, fitting and scoring do not rerun the query and its joins.
    providers = checkpoint(providers.filter(calendar.contains(month)))
    split = F.when(month < study.holdout_from, "train").otherwise("test")
    labeller = ProviderLabeller.of(providers, dept_requests, calendar)
    # Checkpoint after a shuffle join so treatment, fitting and scoring do not each repeat it.
    labelled_df = (
        labeller.rows()
        if labeller.departments.is_small
        else checkpoint(labeller.rows())
    )
    labelled_df = labelled_df.withColumn("split", split)

    training = TrainingSet.of(labelled_df.filter("split = 'train'"), predictors)
    classifier = training.fit(setting)
    scores = score_moments(training.blocks.moments(), training.variables)
    classifier.save(spark, f"{output_dir}/classifier")
    output_cols = ["target", "matched", "split", "probability", "prediction"]
    predictions = classifier.predict(labelled_df).select(*key_cols, *output_cols)
    test_df = write_table(predictions, f"{output_dir}/predictions").filter(
        "matched AND split = 'test'"
    )
    auc_df = metrics.evaluate(test_df, "probability", "target", by=["split"]).select(
        "split", "auc"
    )
    test_auc = dict(auc_df.collect()).get("test")

    source_cols = {
        v: column
        for column in predictors
        for v in training.treatment.variables_of(column)
    }
    importances = classifier.learner.importances
    report_rows = [
        (
            source_cols[variable],
            *score[:2],
            score.correlation,
            score.recommended,
            importance,
            test_auc,
        )
        for variable, score, importance in zip(training.variables, scores, importances)
    ]
    return literal_table(spark, report_rows, _SCHEMA)


def _read_queries(spark: SparkSession, data: Inputs, *queries: str) -> list[DataFrame]:
    load_productivity = cache(partial(clean_productivity, spark, data))
    load_registry = cache(partial(build_lookup, spark, data))

    def enrich_productivity() -> DataFrame:
        return Lookup.of(load_registry(), ["npi"]).join(
            load_productivity(), hashed=True
        )

    table_loaders = {
        "clean_productivity": load_productivity,
        "registry_lookup": load_registry,
        "enriched_productivity": enrich_productivity,
    }
    return [
        _ensure_key_columns(read_sql(spark, data, query, **table_loaders))
        for query in queries
    ]


def _ensure_key_columns(df: DataFrame) -> DataFrame:
    df = lower_case_names(df)
    if "post_pd" not in df.columns or not {"dept", "dept_name"} & set(df.columns):
        raise ValueError(f"a query must give dept and post_pd, but gives {df.columns}")
    if df.schema["post_pd"].dataType != IntegerType():
        df = df.withColumn("post_pd", strict_cast("post_pd", IntegerType()))
        # Force the cast so an invalid month fails before training and no later filter can hide it.
        df.select(F.max("post_pd")).collect()
    return df if "dept" in df.columns else clean(conform(df, "provider_productivity"))
