"""Helpers for applying NumPy functions to rows that each contain an array of values.

A record is one such row as a dict. Python overhead is per record, while per-value work is
vectorized in NumPy.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import staffcast

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(staffcast)

Record = dict[str, Any]

FAN_IN = 64
"""Maximum number of partial sums combined in a single merge."""

_BATCH_BYTES = 1 << 20
_INPUT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BYTES = "8m"
_COLLECTED_VALUES = 8_000_000
_STRIP_ROWS = 512


class RowExpansion(NamedTuple):
    """Source rows and the function that expands them within a task. Extra columns pass through."""

    source: DataFrame
    expand: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    by_stem: Callable[[DataFrame, Sequence[str]], RowExpansion] | None = None
    """Given `source` and pass-through columns, build this expansion from single-`stem` rows."""


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_transposed_matrix(column: pa.ListArray) -> np.ndarray:
    """Return the transpose of `as_matrix(column)`, copied in chunks that fit the CPU cache."""
    matrix = as_matrix(column)
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP_ROWS):
        transposed[:, start : start + _STRIP_ROWS] = matrix[
            start : start + _STRIP_ROWS
        ].T
    return transposed


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size` rows. The last batch may be smaller."""
    pending, rows_needed = [], batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            chunk = pa.concat_batches([*pending, batch[:rows_needed]])
            pending = []
            batch = batch[rows_needed:]
            rows_needed = batch_size
            yield chunk
        if len(batch):
            pending.append(batch)
            rows_needed -= len(batch)
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return its records as a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _to_batches(func(batches), arrow_schema), spark_schema
    )


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map each record to zero or more records."""
    _limit_batch_size(df)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for record in _to_records(batches):
            yield from func(record)

    return map_batches(df, process_partition, schema)


def repartition_and_map(
    df: DataFrame,
    partition_id: Column,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Repartition by `partition_id`, then apply `map_batches`. Row order is not guaranteed."""
    _limit_batch_size(df)
    return map_batches(
        df.repartitionById(n_partitions, partition_id.cast("int")), func, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[Record]], Record],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Reduce each group to one record. Groups are streamed, never fully loaded into memory."""
    _limit_batch_size(df)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for _, group in itertools.groupby(
            _to_records(batches), operator.itemgetter(*keys)
        ):
            first = next(group)
            yield {key: first[key] for key in keys} | func(
                itertools.chain([first], group)
            )

    return map_batches(
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def tree_sum(
    partials_df: DataFrame, keys: Sequence[str], n_blocks: int, leave: int = 1
) -> DataFrame:
    """Sum the float64 arrays in `sums` by tree reduction until at most `leave` rows remain per key.

    Expects at most one row per key and `block`, with block numbers below `n_blocks`.
    """

    def merge_sums(group: Iterator[Record]) -> Record:
        return {
            "sums": sum(np.frombuffer(record["sums"]) for record in group).tobytes()
        }

    while n_blocks > leave:
        n_blocks = math.ceil(n_blocks / FAN_IN)
        regrouped_df = partials_df.withColumn("block", F.expr(f"block DIV {FAN_IN}"))
        n_partitions = max(
            n_blocks, partials_df.sparkSession.sparkContext.defaultParallelism
        )
        partials_df = map_groups(
            regrouped_df,
            [*keys, "block"],
            merge_sums,
            partials_df.schema.toDDL(),
            n_partitions,
        )
    return partials_df


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `func` to each batch of a materialized DataFrame and sum the model-sized results.

    Each task emits one array, so the task count scales with the number of cores, not rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        sums = sum(map(func, filter(len, batches)), np.zeros(shape))
        yield {"block": TaskContext.get().partitionId(), "sums": sums.tobytes()}

    max_collected_rows = min(
        FAN_IN, math.ceil(_COLLECTED_VALUES / max(1, math.prod(shape)))
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(1, max_collected_rows // n_cores)
    partials_df = map_batches(
        df.coalesce(n_partitions), sum_partition, "block bigint, sums binary"
    )
    collected_partials = tree_sum(
        partials_df, [], n_partitions, leave=max_collected_rows
    ).toArrow()
    arrays = (
        np.frombuffer(sums).reshape(shape)
        for sums in collected_partials["sums"].to_pylist()
    )
    return sum(arrays, np.zeros(shape))


def _limit_batch_size(df: DataFrame) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    A record may hold megabytes, while Spark's default batch size assumes 10,000 ordinary rows.
    Spark only reads the setting at execution time, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(_INPUT_BYTES_SETTING, None) is None:
        conf.set(_INPUT_BYTES_SETTING, _INPUT_BYTES)


def _to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Convert Arrow batches to records one slice at a time to limit memory use."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for record in records:
        pending.append(record)
        pending_bytes += sum(
            len(field) if isinstance(field, bytes) else 256 for field in record.values()
        )
        if pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
