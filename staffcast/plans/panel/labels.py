"""The panel spine: one labelled row for every department and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.numbers import flag
from staffcast.functions.periods import Calendar, to_period
from staffcast.operators.series import shift
from staffcast.sources.tables import Inputs, read_table
from staffcast.study import (
    DEFAULT_STUDY,
    HORIZON_MONTHS,
    LEAD_LABELS,
    PAST_LABELS,
    Study,
)


def read_department_list(
    spark: SparkSession, data: Inputs, list_name: str
) -> DataFrame:
    """Read the departments on a manually maintained list, either 'extra' or 'excluded'."""
    lists = read_table(spark, data, "department_lists")
    return lists.filter(F.col("list_name") == list_name).select("dept")


def panel_departments(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the distinct departments that have made a request or are listed as extra."""
    return _read_requests_with_extras(spark, data).select("dept").distinct()


def collect_request_months(
    spark: SparkSession, data: Inputs, calendar: Calendar
) -> DataFrame:
    """Return one row per panel department, with its set of request months in `requested`."""
    return (
        _read_requests_with_extras(spark, data)
        .select("dept", to_period("date_created").alias("post_pd"))
        .groupBy("dept")
        .agg(calendar.month_set(F.col("post_pd")).alias("requested"))
    )


def add_target(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Replace the `requested` set with `target`, which is 1 if the row's month is in the set."""
    target = flag(calendar.is_in_set(F.col("post_pd"), "requested"))
    return df.withColumn("target", target).drop("requested")


def build_monthly_targets(
    spark: SparkSession, data: Inputs, calendar: Calendar
) -> DataFrame:
    """Return one row per panel department and month, with `target` 1 if it has a request.

    Requests are aggregated into a month set per department, then exploded over the calendar. This
    needs one shuffle with partial aggregation and no join.
    """
    departments = collect_request_months(spark, data, calendar)
    return add_target(
        departments.withColumn("post_pd", F.explode(calendar.as_array())), calendar
    )


def add_lead_labels(targets: DataFrame) -> DataFrame:
    offsets = {LEAD_LABELS[days]: months for days, months in HORIZON_MONTHS.items()}
    return shift(targets, ["dept"], "post_pd", "target", offsets)


def horizon_labels(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the panel's labels: the current month's request flag and its 30/60/90-day lags."""
    offsets = {PAST_LABELS[days]: -months for days, months in HORIZON_MONTHS.items()}
    targets = build_monthly_targets(spark, data, study.calendar)
    return shift(targets, ["dept"], "post_pd", "target", offsets)


def forecast_labels(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the request flag's 30/60/90-day leads, which are null past the panel's last month."""
    return add_lead_labels(build_monthly_targets(spark, data, study.calendar))


def _read_requests_with_extras(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the requests and append a row with a null date for each extra department."""
    requests = read_table(spark, data, "hiring_requests").select("dept", "date_created")
    extra_departments = read_department_list(spark, data, "extra")
    return requests.unionByName(extra_departments, allowMissingColumns=True).dropna(
        subset=["dept"]
    )
