"""Read input tables from a Parquet directory or from the session catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from staffcast.functions.text import quote_identifier, strict_cast
from staffcast.sources.folders import check_overwritable, list_folder

Inputs = str | Mapping[str, str | DataFrame]
"""The source of a job's input tables.

Either a directory with a `<name>.parquet` file or subdirectory per table, or a mapping from table
name to a catalog table, a SQL query or a DataFrame. A table missing from the mapping is looked up
by name in the session catalog.
"""

SCHEMAS = {
    "hiring_requests": """
        request_id bigint, date_created timestamp_ntz, dept string, replacement string,
        loaded_at timestamp_ntz""",
    "provider_productivity": """
        provider_number bigint, post_pd int, dept_name string, provider_npi bigint,
        provider_name string, gender string, provider_type string, provider_specialty string,
        provider_reporting_specialty string, provider_clinical_fte double, wrvus double,
        uhcwrvus double, new_patient_appts_14_days string, new_patient_appts_scheduled string,
        new_patient_appts_total_lag string, completed_appts string,
        possible_scheduled_appts string, slots_available string, loaded_at timestamp_ntz""",
    "registry_responses": """
        response_id bigint, requested_npi bigint, fetched_at timestamp_ntz, body string""",
    "registry_cache_lines": "file_name string, line_no bigint, line_text string",
    "department_lists": "dept string, list_name string",
}

OPTIONAL_COLUMNS = {"loaded_at"}
"""Columns filled with nulls when missing from the source."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read only the declared columns of an input table."""
    return read_table_with_extra_columns(spark, data, name).selectExpr(
        *StructType.fromDDL(SCHEMAS[name]).names
    )


def read_table_with_extra_columns(
    spark: SparkSession, data: Inputs, name: str
) -> DataFrame:
    """Read the declared columns of an input table, followed by any extra columns."""
    if isinstance(data, str):
        path = table_path(data, name)
        return conform(
            spark.read.schema(file_schema(spark, path, name)).parquet(path), name
        )
    source = data.get(name, name)
    if isinstance(source, str):
        source = spark.sql(source) if len(source.split()) > 1 else spark.table(source)
    return conform(source, name)


def file_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Infer the Parquet schema, keeping declared timestamps NTZ to avoid time zone conversion."""
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    ntz_types = {
        f.name: f.dataType for f in declared_schema if f.dataType == TimestampNTZType()
    }
    inferred_schema = spark.read.parquet(path).schema
    return StructType(
        [
            StructField(f.name, ntz_types.get(f.name.lower(), f.dataType))
            for f in inferred_schema
        ]
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename and cast columns to match the declared schema, e.g. a month stored as a string.

    A missing required column raises immediately; an invalid value raises when it is read.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := set(declared_schema.names) - set(actual_types) - OPTIONAL_COLUMNS:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    casts = {
        field.name: (
            strict_cast(field.name, field.dataType)
            if field.name in actual_types
            else F.lit(None).cast(field.dataType)
        )
        for field in declared_schema
        if actual_types.get(field.name) != field.dataType
    }
    extra_columns = [
        quote_identifier(column)
        for column in df.columns
        if column.lower() not in declared_schema.names
    ]
    return df.withColumns(casts).selectExpr(
        *(f"{c} AS {c}" for c in declared_schema.names), *extra_columns
    )


def read_sql(
    spark: SparkSession,
    data: Inputs,
    text: str,
    arguments: dict | None = None,
    **derived_tables: Callable[[], DataFrame],
) -> DataFrame:
    """Run a Spark SQL query that can reference the input tables and `derived_tables` by name.

    `arguments` binds `:name` parameters. Existing session views are not modified.
    """
    available_tables = data
    if isinstance(data, str):
        available_tables = [
            file.removesuffix(".parquet") for file in list_folder(spark, data)
        ]
    readers = {
        n: partial(read_table_with_extra_columns, spark, data, n)
        for n in SCHEMAS
        if n in available_tables
    }
    referenced_tables = {
        name: read()
        for name, read in (readers | derived_tables).items()
        if name in text.lower()
    }
    if not referenced_tables:
        return spark.sql(text, arguments)
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    query = text.rstrip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{query}\n)", arguments, **referenced_tables
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it has fewer partitions than there are cores.

    Worth the shuffle before expensive per-row work. Large inputs already have enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_table(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    check_overwritable(df.sparkSession, path)
    df.write.options(**options).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Uses Arrow, so no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
