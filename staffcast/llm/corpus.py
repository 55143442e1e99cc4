"""Corpus table reader, and keys for joining operator results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import table_path

WHITE_SPACE = r"\x20\x09-\x0D"
"""ASCII whitespace that separates words, for use inside a regex character class."""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `embeddings`, `pages` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact key that orders documents by id, nulls last.

    A hash of the text distinguishes rows with duplicate or null ids.
    """
    return F.struct(
        F.col(id_column).isNull().alias("no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ).alias("identity")


def select_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one complete row of `documents` per key in `selected_keys` (column `identity`)."""
    # Matching the key types exactly lets the join and the deduplication share a shuffle.
    key = document_key(id_column, text_column).cast(
        selected_keys.schema["identity"].dataType
    )
    keyed_docs = documents.select(key.alias("identity"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(selected_keys, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )
