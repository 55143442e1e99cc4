"""Parse stored provider registry JSON responses into a lookup with one row per provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.concurrency import run_concurrently
from staffcast.functions.numbers import flag
from staffcast.functions.text import json_scalar, parse_date, parse_json
from staffcast.operators.dedup import get_latest_records
from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint, new_scratch_path
from staffcast.sources.tables import Inputs, read_table

MIN_VALID_NPI = 1_000_000_000

ATTRIBUTES = (
    "enumeration_date",
    "last_updated",
    "sole_proprietor",
    "specialty_desc",
    "primary",
)
FLAGS = ("is_sole_prop", "is_primary", "is_male")
RECENCY_COLUMNS = ("fetched_at", "response_id")

LOOKUP_FILE = "registry"
MISSES_FILE = "registry_misses"
LOOKUP_SCHEMA = """
    npi bigint, enumeration_date date, last_updated date, sole_proprietor string,
    specialty_desc string, primary boolean"""

_BODY_SCHEMA = """
    result_count double,
    results array<struct<
        number variant,
        basic struct<enumeration_date string, last_updated string, sole_proprietor string>,
        taxonomies array<struct<desc string, primary variant>>>>"""


def is_valid_npi(column: str) -> Column:
    return F.col(column) >= MIN_VALID_NPI


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse `body` into `result_count` and `results`, which are null if the JSON is malformed."""
    # The generator blocks predicate pushdown, which would parse the body again for each filter.
    parsed_body = F.inline(F.array(parse_json(F.col("body"), _BODY_SCHEMA)))
    return responses.select("requested_npi", *RECENCY_COLUMNS, parsed_body)


def extract_provider_records(responses: DataFrame) -> DataFrame:
    """Extract the provider from each response's first result; `npi` is null if there is none."""
    first_result = F.get("results", 0)
    taxonomy = F.get(first_result["taxonomies"], 0)
    no_result = F.col("result_count").eqNullSafe(0)
    return parse_bodies(responses).select(
        "requested_npi",
        *RECENCY_COLUMNS,
        no_result.alias("no_result"),
        F.when(~no_result, json_scalar(first_result["number"], "bigint")).alias("npi"),
        parse_date(first_result["basic"]["enumeration_date"]).alias("enumeration_date"),
        parse_date(first_result["basic"]["last_updated"]).alias("last_updated"),
        first_result["basic"]["sole_proprietor"].alias("sole_proprietor"),
        taxonomy["desc"].alias("specialty_desc"),
        json_scalar(taxonomy["primary"], "boolean").alias("primary"),
    )


def valid_ids(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the distinct NPIs that are valid for lookup (ten or more digits)."""
    return (
        read_providers(spark, data).select("npi").filter(is_valid_npi("npi")).distinct()
    )


def build_lookup(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the same rows as `registry_lookup` without writing any files."""
    return _get_latest_records(
        _read_provider_records(spark, data), valid_ids(spark, data)
    )


def registry_pull_status(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the lookup status of each NPI, to identify invalid or pending ones."""
    responses = checkpoint(_read_provider_records(spark, data).drop(*ATTRIBUTES))
    lookup = _get_latest_records(responses, valid_ids(spark, data))
    return _build_pull_status(_count_rows_per_npi(spark, data), responses, lookup)


def registry_taxonomies(spark: SparkSession, data: Inputs) -> DataFrame:
    """Explode each parseable response into one row per result and taxonomy record."""
    return (
        parse_bodies(read_table(spark, data, "registry_responses"))
        .select("response_id", F.posexplode("results").alias("result_at", "result"))
        .select("*", F.posexplode("result.taxonomies").alias("taxonomy_at", "taxonomy"))
        .select(
            "response_id",
            F.expr("result_at + 1 AS result_no"),
            F.expr("taxonomy_at + 1 AS taxonomy_no"),
            json_scalar(F.col("result.number"), "bigint").alias("npi"),
            F.col("taxonomy.desc").alias("specialty_desc"),
            json_scalar(F.col("taxonomy.primary"), "boolean").alias("primary"),
        )
    )


def enrich(providers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the registry attributes and three flags to rows with `npi` and `gender` columns."""
    return lookup_join(providers, lookup, ["npi"]).withColumns(
        {
            "is_sole_prop": flag(F.col("sole_proprietor") == "YES"),
            "is_primary": flag(F.col("primary")),
            "is_male": flag(F.col("gender") == "M"),
        }
    )


def read_providers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the department, period, NPI and gender columns of the productivity table."""
    return read_table(spark, data, "provider_productivity").selectExpr(
        "dept_name AS dept", "post_pd", "provider_npi AS npi", "gender"
    )


def enrich_providers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each productivity row with its provider's registry attributes and three 0/1 flags."""
    return enrich(read_providers(spark, data), build_lookup(spark, data))


def _read_provider_records(spark: SparkSession, data: Inputs) -> DataFrame:
    return extract_provider_records(read_table(spark, data, "registry_responses"))


def _count_rows_per_npi(spark: SparkSession, data: Inputs) -> DataFrame:
    npis = read_providers(spark, data).select("npi").dropna()
    return npis.groupBy("npi").agg(F.count("*").alias("n_rows"))


def _get_latest_records(responses: DataFrame, npis: DataFrame) -> DataFrame:
    valid_df = responses.filter(is_valid_npi("requested_npi")).dropna(subset=["npi"])
    # Deduplicate before the join so that frequently fetched NPIs do not cause skew.
    deduplicated_df = get_latest_records(
        valid_df, ["requested_npi", "npi"], RECENCY_COLUMNS
    )
    matched_df = deduplicated_df.join(
        npis.toDF("requested_npi"), "requested_npi", "semi"
    )
    return get_latest_records(matched_df, ["npi"], RECENCY_COLUMNS).drop(
        "requested_npi", "no_result", *RECENCY_COLUMNS
    )


def _build_pull_status(
    row_counts: DataFrame, responses: DataFrame, lookup: DataFrame
) -> DataFrame:
    response_stats = responses.groupBy(F.col("requested_npi").alias("npi")).agg(
        F.count("*").alias("n_responses"), F.bool_or("no_result").alias("no_result")
    )
    status = (
        F.when(~is_valid_npi("npi"), "invalid")
        .when(F.col("found"), "found")
        .when(F.col("n_responses") == 0, "not_requested")
        .when(F.col("no_result"), "no_result")
        .otherwise("failed")
    )
    return (
        row_counts.join(response_stats, "npi", "left")
        .join(lookup.select("npi", F.lit(True).alias("found")), "npi", "left")
        .fillna({"n_responses": 0})
        .select("npi", "n_rows", "n_responses", status.alias("status"))
    )
