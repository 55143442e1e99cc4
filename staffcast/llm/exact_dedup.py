"""Whitespace-insensitive exact text deduplication using an extendible hash index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.corpus import WHITE_SPACE, document_key, select_documents_by_key
from staffcast.llm.hash_index import ExtendibleHash
from staffcast.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates texts, keeping the longest (in code points) and breaking ties by smallest id.

    Null texts are treated as empty, and null ids sort last. Identical rows each count toward the
    group size, and exactly one row per group is kept. Other columns are ignored, and empty input
    returns no rows. The index is written to `index_dir`, which must not already exist and defaults
    to a new path in the session's shared scratch directory.
    """

    index: ExtendibleHash = ExtendibleHash()
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, documents: DataFrame, index_dir: str | None = None) -> DataFrame:
        """Return each row's id, `keep_id`, `group_size`, `kept` and normalised `text_sha256`."""
        return self._judge(documents, index_dir).select(
            F.col("claim.identity.id").alias(self.id_column),
            F.col("winner.identity.id").alias("keep_id"),
            "group_size",
            F.expr("claim = winner AS kept"),
            F.col("sha256").alias("text_sha256"),
        )

    def deduplicate(
        self, documents: DataFrame, index_dir: str | None = None
    ) -> DataFrame:
        """Return one row per duplicate group, preserving all input columns."""
        retained_keys = (
            self._judge(documents, index_dir)
            .filter("claim = winner")
            .select("claim.identity")
        )
        return select_documents_by_key(
            documents, retained_keys, self.id_column, self.text_column
        )

    def _judge(self, documents: DataFrame, index_dir: str | None) -> DataFrame:
        """Return each row's sort key (`claim`) with its group's minimum key (`winner`) and size."""
        text = F.coalesce(F.col(self.text_column).cast("string"), F.lit(""))
        negated_length = (-F.length(text)).alias("shortness")
        rows = documents.select(
            F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")
            .cast("binary")
            .alias("content"),
            F.struct(
                negated_length, document_key(self.id_column, self.text_column)
            ).alias("value"),
        )
        index_path = index_dir or new_scratch_path(documents.sparkSession, "hash-index")
        entries = self.index.build(rows, index_path)
        entries = entries.withColumn("claim", F.struct("value.*", "page", "position"))

        salted_keys = ["key", "link", "page"]
        group_window = Window.partitionBy("key", "link")
        partial_aggs = entries.groupBy(*salted_keys).agg(
            F.min("claim").alias("best"), F.count("*").alias("n")
        )
        group_stats = partial_aggs.select(
            *salted_keys,
            F.min("best").over(group_window).alias("winner"),
            F.sum("n").over(group_window).alias("group_size"),
        )
        return entries.join(group_stats, salted_keys)
