"""Clean, export and profile monthly provider productivity data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.numbers import (
    finite_or_null,
    zero_if_null,
    parse_number,
    safe_divide,
)
from staffcast.functions.text import quote_identifier
from staffcast.operators.ordering import add_row_numbers
from staffcast.operators.reshape import lower_case_names, stack
from staffcast.sources.csv_files import read_csv, write_csv
from staffcast.sources.scratch import new_scratch_path
from staffcast.sources.tables import (
    Inputs,
    read_sql,
    read_table,
    read_table_with_extra_columns,
    ensure_min_partitions,
)

CATEGORIES = (
    "gender",
    "provider_type",
    "provider_specialty",
    "provider_reporting_specialty",
)
ATTRIBUTES = ("npi", "provider_name", *CATEGORIES)

# The eleven measures: numeric amounts, counters that arrive as strings, and ratios of two counters.
AMOUNTS = ("provider_clinical_fte", "wrvus", "uhcwrvus")
COUNTERS = (
    "new_patient_appts_14_days",
    "new_patient_appts_scheduled",
    "new_patient_appts_total_lag",
    "completed_appts",
    "possible_scheduled_appts",
    "slots_available",
)
RATIOS = {
    "percentage_completed_appts_available": (
        "completed_appts",
        "possible_scheduled_appts",
    ),
    "percentage_completed_slots_available": ("completed_appts", "slots_available"),
}
MEASURES = (*AMOUNTS, *COUNTERS, *RATIOS)


def clean(raw: DataFrame) -> DataFrame:
    """Clean a batch or streaming DataFrame of raw productivity rows. Extra columns pass through."""
    parsed = (
        lower_case_names(raw)
        .drop("provider_number")
        .withColumnsRenamed({"dept_name": "dept", "provider_npi": "npi"})
        .withColumns(
            {amount: finite_or_null(amount) for amount in AMOUNTS}
            | {counter: zero_if_null(parse_number(counter)) for counter in COUNTERS}
        )
        .withColumns(
            {name: safe_divide(*counters) for name, counters in RATIOS.items()}
        )
    )
    known_columns = ("dept", "post_pd", *ATTRIBUTES, *MEASURES)
    extra_columns = [column for column in parsed.columns if column not in known_columns]
    return parsed.selectExpr(*known_columns, *map(quote_identifier, extra_columns))


def read_clean(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read and clean only the table's declared columns, which are all that downstream jobs use."""
    return clean(read_table(spark, data, "provider_productivity"))


def clean_productivity(
    spark: SparkSession, data: Inputs, *, sql: str | None = None
) -> DataFrame:
    """Return all productivity rows with renamed keys, parsed counters and two utilisation ratios.

    Counters that do not parse to a finite number become 0; NaN and infinite amounts become null.
    Pass `sql` to load the raw rows with a query against the `provider_productivity` table.
    """
    if sql is not None:
        return clean(read_sql(spark, data, sql))
    return clean(read_table_with_extra_columns(spark, data, "provider_productivity"))


def productivity_csv_round_trip(
    spark: SparkSession, data: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned productivity data as gzipped CSV and read it back.

    The round trip is lossless, except that CSV does not distinguish empty strings from nulls.
    """
    path = f"{output_dir or new_scratch_path(spark, 'export')}/productivity"
    cleaned = clean(
        ensure_min_partitions(
            read_table_with_extra_columns(spark, data, "provider_productivity")
        )
    )
    write_csv(cleaned, path)
    return read_csv(spark, path, cleaned.schema)


def category_value_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count rows for each department and provider category value, ranked within each column."""
    counts = (
        read_table(spark, data, "provider_productivity")
        .select(stack(("dept_name", *CATEGORIES), "column_name"))
        .dropna(subset=["value"])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    return add_row_numbers(
        counts, [F.desc("n"), "value"], "rank_no", by=["column_name"]
    )


def counter_parse_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count null, unparseable, zero and non-zero values per month and counter.

    This distinguishes true zeros from values that cleaning coerces to 0.
    """
    return (
        read_table(spark, data, "provider_productivity")
        .select("post_pd", stack(COUNTERS, "counter", "text"))
        .withColumn("number", parse_number("text"))
        .groupBy("post_pd", "counter")
        .agg(
            F.expr("count(*) - count(text) AS n_null"),
            F.expr("count(text) - count(number) AS n_unparsed"),
            F.expr("count_if(number = 0) AS n_zero"),
            F.expr("count_if(number != 0) AS n_nonzero"),
        )
    )
