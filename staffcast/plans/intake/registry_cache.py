"""Import the cached lookup of an earlier registry pull from CSV lines and upsert new records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.text import csv_fields, parse_date
from staffcast.operators.dedup import get_latest_records
from staffcast.plans.intake.registry import ATTRIBUTES, LOOKUP_SCHEMA, build_lookup
from staffcast.sources.keyed_table import KeyedTable
from staffcast.sources.scratch import checkpoint, new_scratch_path
from staffcast.sources.tables import Inputs, read_table, write_table

_POSITION_COLUMNS = ("file_name", "line_no")

# Field parser for each data type in the lookup schema. Malformed values become null.
_PARSERS = {
    "bigint": lambda text: F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint")),
    "date": parse_date,
    "boolean": lambda text: F.when(
        text.rlike(r"^(?i:true|false)\z"), text.try_cast("boolean")
    ),
    "string": lambda text: text,
}


def parse_cache_lines(lines: DataFrame) -> DataFrame:
    """Skip each file's header and add an `accepted` flag and the parsed lookup columns."""
    types = dict(column.split() for column in LOOKUP_SCHEMA.split(","))
    raw_fields = {
        name: F.get("_fields", position) for position, name in enumerate(types)
    }
    is_valid = F.isnotnull("npi")
    for name, text in raw_fields.items():
        is_valid &= text.isNull() | F.isnotnull(name)
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_fields", csv_fields(F.col("line_text"), len(types)))
        .withColumns(
            {name: _PARSERS[types[name]](text) for name, text in raw_fields.items()}
        )
        .withColumn("accepted", is_valid)
        .withColumns({name: F.when(F.col("accepted"), F.col(name)) for name in types})
        .select(*lines.columns, "accepted", *types)
    )


def registry_cache_import(
    spark: SparkSession, data: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Parse cached CSV lines into typed columns, and copy raw malformed lines to `quarantine`."""
    output_dir = output_dir or new_scratch_path(spark, "registry-cache")
    parsed_df = checkpoint(
        parse_cache_lines(read_table(spark, data, "registry_cache_lines"))
    )
    rejected_df = parsed_df.filter(~F.col("accepted")).select(
        *_POSITION_COLUMNS, "line_text"
    )
    write_table(rejected_df, f"{output_dir}/quarantine")
    return parsed_df.drop("line_text")


def get_lookup_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, f"{LOOKUP_SCHEMA}, origin string", keys=("npi",))


def upsert_lookup(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert lookup rows. `origin` records whether the provider was in the initial lookup."""
    existing_df = table.read().filter(F.col("origin") != "added")
    origins = existing_df.select("npi", F.lit("replaced").alias("origin"))
    table.upsert(updates.join(origins, "npi", "left").fillna({"origin": "added"}))


def registry_cache_upsert(
    spark: SparkSession, data: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new registry pull into the `provider_lookup` table and return the table.

    If the table does not exist, it is initialised from each provider's last accepted cache line.
    """
    output_dir = output_dir or new_scratch_path(spark, "registry-cache")
    table = get_lookup_table(spark, f"{output_dir}/provider_lookup")
    if not table.exists():
        parsed_df = parse_cache_lines(read_table(spark, data, "registry_cache_lines"))
        records = parsed_df.select(*_POSITION_COLUMNS, "npi", *ATTRIBUTES)
        initial_df = get_latest_records(records, ["npi"], _POSITION_COLUMNS).dropna(
            subset=["npi"]
        )
        table.upsert(initial_df.withColumn("origin", F.lit("kept")))
    upsert_lookup(table, build_lookup(spark, data))
    return table.read()
