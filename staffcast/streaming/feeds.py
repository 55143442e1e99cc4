"""File sources and exactly-once sinks for streaming jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staffcast.limits import Limits
from staffcast.sources.folders import is_committed
from staffcast.sources.keyed_table import KeyedTable
from staffcast.sources.scratch import new_scratch_path
from staffcast.sources.tables import (
    SCHEMAS,
    Inputs,
    conform,
    file_schema,
    read_table_with_extra_columns,
    table_path,
    write_table,
)

BACKFILL_BATCHES = 3
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A landing directory for the Parquet files of one input table."""

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    """Trigger interval, such as '5 minutes'. If unset, the job stops once it has caught up."""


def backfill_feed(
    spark: SparkSession, data: Inputs, table_name: str, output_dir: str
) -> Feed:
    """Create a feed that replays a stored table in several micro-batches.

    A directory with enough files is streamed in place. A micro-batch reads whole files, so any
    other table is first copied once into multiple files, preserving its rows and their order.
    """
    df = read_table_with_extra_columns(spark, data, table_name)
    if isinstance(data, str) and len(df.inputFiles()) >= BACKFILL_BATCHES:
        path = table_path(data, table_name)
    else:
        path = f"{output_dir}/backfill/{table_name}"
        if not is_committed(spark, path):
            write_table(
                df, path, maxRecordsPerFile=math.ceil(df.count() / BACKFILL_BATCHES)
            )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, round(len(df.inputFiles()) / BACKFILL_BATCHES))
    return Feed(path, min(files_per_batch, Feed.files_per_batch))


@dataclass(frozen=True)
class StreamJob:
    """A stream of one input table, and the directory for its output tables and checkpoints.

    When restarted with the same directory, the job resumes after the last completed micro-batch.
    """

    rows: DataFrame
    feed: Feed
    output_dir: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data: Inputs,
        table_name: str,
        output_dir: str | None,
        feed: Feed | None,
    ) -> StreamJob:
        output_dir = output_dir or new_scratch_path(spark, "stream")
        feed = feed or backfill_feed(spark, data, table_name, output_dir)
        # Infer any extra columns from the files that have arrived so far.
        input_files = (
            spark.read.schema(SCHEMAS[table_name]).parquet(feed.path).inputFiles()
        )
        schema = (
            file_schema(spark, feed.path, table_name)
            if input_files
            else SCHEMAS[table_name]
        )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", feed.files_per_batch
        )
        return cls(conform(reader.parquet(feed.path), table_name), feed, output_dir)

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to a Parquet table. The sink's metadata log hides uncommitted files."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/{name}"
        )
        return self._start(writer.partitionBy(*partition_by), name)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table written by `append`, using the schema and column order of `like`."""
        df = like.sparkSession.read.schema(like.schema).parquet(
            f"{self.output_dir}/{name}"
        )
        return df.select(*like.columns)

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        path = f"{self.output_dir}/{name}"
        return KeyedTable(self.rows.sparkSession, path, schema, tuple(keys), **options)

    def upsert(
        self,
        updates_df: DataFrame,
        table: KeyedTable,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Upsert each micro-batch's changes. Full rows are written, so replays are idempotent."""
        writer = updates_df.writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, _: table.upsert(transform_batch(batch_df))
        )
        return self._start(writer, table.path.rpartition("/")[2])

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        interval = self.feed.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.output_dir}/progress/{name}"
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all on any failure or interrupt."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to a bounded-memory RocksDB state store, keeping explicit settings.

    A query's state store provider and partition count cannot change after its first start.
    """
    conf_prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{conf_prefix}.providerClass": ROCKSDB_STORE,
        f"{conf_prefix}.rocksdb.boundedMemoryUsage": "true",
        f"{conf_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": Limits.of(spark).state_partitions,
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
