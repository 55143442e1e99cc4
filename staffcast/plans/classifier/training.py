"""Classifier training data: provider rows labelled by their department's requests that month."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.periods import Calendar
from staffcast.functions.text import quote_identifier
from staffcast.operators.joins import Lookup
from staffcast.operators.ordering import add_row_numbers
from staffcast.operators.splits import random_side
from staffcast.plans.intake.productivity import (
    AMOUNTS,
    ATTRIBUTES,
    COUNTERS,
    MEASURES,
    clean_productivity,
)
from staffcast.plans.panel.labels import add_target, collect_request_months
from staffcast.sources.tables import Inputs
from staffcast.study import DEFAULT_STUDY, KEYS, Study

log = logging.getLogger(__name__)

ROW_KEYS = (*KEYS, "npi")

# Fill values for nulls, used when complete rows are required. Ratios have no default.
DEFAULTS = {
    "provider_name": "UNKNOWN",
    "gender": "UNKNOWN",
    "provider_type": "Not Provided",
    "provider_specialty": "Not Provided",
    "provider_reporting_specialty": "Not Provided",
    "npi": 0,
    **dict.fromkeys((*AMOUNTS, *COUNTERS), 0.0),
}

# Labelling, variable treatment and scoring add these columns, so the input must not contain them.
_RESERVED_COLUMNS = {
    *(
        "requested",
        "target",
        "matched",
        "split",
        "fold",
        "features",
        "probability",
        "prediction",
    ),
    *("n", "positives", "prevalence_code", "logit_code"),
}


@dataclass(frozen=True)
class ProviderLabeller:
    """Labels provider rows using a lookup of each department's request and reporting months.

    A left join from months to provider rows would be skewed, sending all rows of a large
    department-month to one task. Instead, provider rows are joined to the lookup, and months with
    no provider rows are unioned in afterwards. The lookup has one row per department rather than
    per department-month, so it can still be broadcast at larger data volumes.
    """

    providers: DataFrame
    departments: Lookup
    calendar: Calendar

    @classmethod
    def of(
        cls, providers: DataFrame, request_months: DataFrame, calendar: Calendar
    ) -> ProviderLabeller:
        """Build a labeller from provider rows and the output of `collect_request_months`.

        `providers` must contain the key columns and may contain others.
        """
        invalid_columns = [
            c
            for c in providers.columns
            if c in _RESERVED_COLUMNS or not c.isidentifier()
        ]
        if invalid_columns:
            raise ValueError(
                f"rename or drop the columns {invalid_columns}, whose names are unusable"
            )
        month = F.col("post_pd")
        providers = providers.filter(calendar.contains(month))
        extra_row_count = F.col("count") - 1
        has_request = calendar.is_in_set(month, "requested")
        departments = (
            request_months.join(providers.groupBy(*KEYS).count(), "dept", "left")
            .groupBy("dept", "requested")
            .agg(
                calendar.month_set(month).alias("reported"),
                F.sum(extra_row_count).alias("further_rows"),
                F.sum(F.when(has_request, extra_row_count)).alias("further_ones"),
            )
        )
        return cls(providers, Lookup.of(departments, ["dept"]), calendar)

    @classmethod
    def read(cls, spark: SparkSession, data: Inputs, study: Study) -> ProviderLabeller:
        calendar = study.training_calendar
        columns = dict.fromkeys(
            [*KEYS, *ATTRIBUTES, *MEASURES, *study.further_predictors]
        )
        providers = clean_productivity(spark, data).selectExpr(
            *map(quote_identifier, columns)
        )
        return cls.of(
            providers, collect_request_months(spark, data, calendar), calendar
        )

    def rows(self) -> DataFrame:
        """Return labelled rows: the keys, `target`, `matched` and the other provider columns."""
        matched = self.departments.select("requested").join(
            self.providers, "inner", hashed=True
        )
        matched = matched.withColumn("matched", F.lit(True))
        unmatched = (
            self.departments.frame.withColumn(
                "post_pd", F.explode(self.calendar.as_array())
            )
            .filter(~self.calendar.is_in_set(F.col("post_pd"), "reported"))
            .select(*KEYS, "requested", F.lit(False).alias("matched"))
        )
        combined = matched.unionByName(unmatched, allowMissingColumns=True)
        non_key_columns = [
            quote_identifier(column)
            for column in self.providers.columns
            if column not in KEYS
        ]
        return add_target(combined, self.calendar).selectExpr(
            *KEYS, "target", "matched", *non_key_columns
        )

    def class_sizes(self) -> tuple[int, int]:
        """The positive and the negative rows. Every month has one row, and maybe further ones."""
        n_requested_sql = "aggregate(requested, 0, (n, word) -> n + bit_count(word))"
        n_positives, n_rows = self.departments.frame.selectExpr(
            f"coalesce(sum({n_requested_sql} + coalesce(further_ones, 0)), 0)",
            f"count(*) * {len(self.calendar.periods)} + coalesce(sum(further_rows), 0)",
        ).first()
        return n_positives, n_rows - n_positives


def labelled_providers(spark: SparkSession, data: Inputs, study: Study) -> DataFrame:
    """Return the same rows as `training_table`, without logging class sizes."""
    return ProviderLabeller.read(spark, data, study).rows()


def training_table(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Label each provider row with `target` = 1 if its department requested headcount that month.

    A department-month with no productivity data gets one row of nulls, with `matched` set to
    false. Logs the size of each class.
    """
    labeller = ProviderLabeller.read(spark, data, study)
    log.info(
        "The training table has %d positive and %d negative rows",
        *labeller.class_sizes(),
    )
    return labeller.rows()


def fill_provider_defaults(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the training table with nulls filled from the per-column defaults."""
    return labelled_providers(spark, data, study).fillna(DEFAULTS)


def training_rows_sorted(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Number the training rows by productivity month, with unmatched months first."""
    source_pd = F.when(F.col("matched"), F.col("post_pd")).alias("source_pd")
    labelled = labelled_providers(spark, data, study).select(
        source_pd, *ROW_KEYS, "target"
    )
    numbered = add_row_numbers(labelled, [F.asc_nulls_first("source_pd")], "row_no")
    return numbered.select("row_no", *labelled.columns)


def split_providers(spark: SparkSession, data: Inputs, study: Study) -> DataFrame:
    """Return the training table with a train/test `split` column."""
    labelled = labelled_providers(spark, data, study)
    return labelled.withColumn("split", random_side(KEYS, study.seed))


def train_test_split(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a seeded 80/20 split, grouped by department-month to prevent label leakage."""
    return split_providers(spark, data, study).select(*ROW_KEYS, "target", "split")
