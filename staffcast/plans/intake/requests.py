"""Daily counts and monthly labels from the hiring request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import Inputs, read_sql, read_table

REQUEST_LABELS_SQL = """
SELECT DISTINCT dept, date_format(to_date(date_created), 'yyyyMM') AS post_pd, 1 AS target
FROM hiring_requests
WHERE dept IS NOT NULL
"""
"""Spark SQL equivalent of `request_labels`, as a template for custom label queries."""


def request_labels(
    spark: SparkSession, data: Inputs, *, sql: str | None = None
) -> DataFrame:
    """Return one positive label per department and month (a YYYYMM string) with a request.

    Requests without a department are dropped, and those without a date share a null month. Pass
    `sql` to load the labels with a custom query on the `hiring_requests` table instead.
    """
    if sql is not None:
        return read_sql(spark, data, sql)
    return (
        read_table(spark, data, "hiring_requests")
        .dropna(subset=["dept"])
        .select(
            "dept", F.date_format(F.to_date("date_created"), "yyyyMM").alias("post_pd")
        )
        .distinct()
        .withColumn("target", F.lit(1))
    )


def daily_request_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the requests with a non-null `replacement` per day and department."""
    return (
        read_table(spark, data, "hiring_requests")
        .groupBy(F.to_date("date_created").alias("request_date"), "dept")
        .agg(F.count("replacement").alias("replacement_counts"))
        .select(
            "request_date",
            "dept",
            F.date_format("request_date", "yyyy").alias("year"),
            F.date_format("request_date", "MM").alias("month"),
            "replacement_counts",
        )
    )
