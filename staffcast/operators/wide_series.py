"""Vectorized equivalent of `fill_gaps` and `add_trends` for wide panels.

Window functions require unpivoting to one row per month and column, then sorting all those rows.
Here Spark partitions and sorts the wide rows, and each task processes its entities column by
column. Values are summed in the same order as in the window functions, so the results match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from staffcast.functions.numbers import EPSILON
from staffcast.functions.periods import month_index
from staffcast.functions.text import quote_identifier
from staffcast.operators.records import RowExpansion, rebatch

_MONTH = "_month"
_CHUNK_ROWS, _CHUNK_VALUES = 65_536, 2_000_000


@dataclass(frozen=True)
class WideSeries:
    """Derives time series from a panel. All rows of an entity must be in the same partition."""

    entity: str
    period: str
    columns: Sequence[str]
    series: Sequence[str]
    """The series to output: any subset of `value` and the `trend_columns` of the windows."""
    windows: Sequence[int]
    look_ahead: bool = True
    change: Callable[[np.ndarray], np.ndarray] | None = None
    """Optional transform applied to all derived values."""
    zero_if_missing: bool = False

    def by_column(self, panel: DataFrame) -> DataFrame:
        """Return one row per panel row and column, with its name in `stem` and series in `values`."""
        return self._rows(
            self.column_expansion(panel), "stem string, values array<double>"
        )

    def column_expansion(self, panel: DataFrame) -> RowExpansion:
        """Return `by_column` as a lazy expansion that a downstream task can apply itself."""

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _align_batches_by_entity(
                rebatch(batches, _CHUNK_ROWS), self.entity
            ):
                yield from self._column_batches(batch)

        return RowExpansion(self._in_order(panel), expand, self._strip_expansion)

    def by_row(self, panel: DataFrame) -> DataFrame:
        """Return one row per panel row, with the series of all columns concatenated in `values`."""
        shape = len(self.columns), len(self.series)
        batch_size = min(_CHUNK_ROWS, 1 + _CHUNK_VALUES // max(1, shape[0] * shape[1]))

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _align_batches_by_entity(
                rebatch(batches, batch_size), self.entity
            ):
                values, null_mask = (
                    np.empty((len(batch), *shape), dtype) for dtype in (float, bool)
                )
                for i, matrices in enumerate(self._matrices(batch)):
                    values[:, i], null_mask[:, i] = matrices
                context = batch.drop_columns([*self.columns, _MONTH])
                yield context.append_column("values", _to_list_array(values, null_mask))

        return self._rows(
            RowExpansion(self._in_order(panel), expand), "values array<double>"
        )

    def _strip_expansion(
        self, sorted_panel: DataFrame, context_cols: Sequence[str]
    ) -> RowExpansion:
        """Return a `column_expansion` over self-contained column chunks that any task can expand.

        A chunk is one row with a `stem` and an array of that column's values for many complete
        entities. Parallel arrays hold each value's month, `context_cols` and encoded entity ID.
        """
        shared_cols = [_MONTH, *context_cols]
        schema = StructType.fromDDL("stem string, cells array<double>")
        schema.add(self.entity, ArrayType(IntegerType()))
        for name in shared_cols:
            schema.add(name, ArrayType(sorted_panel.schema[name].dataType))
        names = schema.names

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _align_batches_by_entity(
                rebatch(batches, _CHUNK_ROWS), self.entity
            ):
                arrays = [
                    _encode_entities(batch[self.entity]),
                    *batch.select(shared_cols).columns,
                ]
                for column in self.columns:
                    values = batch[column].cast(pa.float64(), safe=False)
                    lists = [
                        pa.ListArray.from_arrays([0, len(batch)], a)
                        for a in (values, *arrays)
                    ]
                    yield pa.record_batch([pa.array([column]), *lists], names)

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for stem, *lists in zip(*batch.select(names).columns):
                    column = stem.as_py()
                    chunk = pa.record_batch(
                        [item.values for item in lists], [column, *names[2:]]
                    )
                    yield from replace(self, columns=[column])._column_batches(chunk)

        projected = sorted_panel.select(
            *map(quote_identifier, (self.entity, *shared_cols, *self.columns))
        )
        return RowExpansion(projected.mapInArrow(build_chunks, schema), expand)

    def _column_batches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        context = batch.drop_columns([*self.columns, _MONTH])
        for column, (values, null_mask) in zip(self.columns, self._matrices(batch)):
            with_stem = context.append_column("stem", pa.repeat(column, len(batch)))
            yield with_stem.append_column("values", _to_list_array(values, null_mask))

    def _in_order(self, panel: DataFrame) -> DataFrame:
        sorted_panel = panel.sortWithinPartitions(self.entity, self.period)
        return sorted_panel.withColumn(_MONTH, month_index(F.col(self.period)))

    def _rows(self, expansion: RowExpansion, added_fields_ddl: str) -> DataFrame:
        context_schema = expansion.source.drop(*self.columns, _MONTH).schema
        schema = StructType(
            [*context_schema, *StructType.fromDDL(added_fields_ddl)]
        ).toNullable()
        return expansion.source.mapInArrow(expansion.expand, schema)

    def _matrices(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a (row, series) value matrix and its null mask for each column."""
        starts = _entity_start_indices(batch[self.entity])
        lengths = np.diff(starts, append=len(batch))
        row_mask = np.arange(lengths.max()) < lengths[:, None]

        def to_entity_matrix(array: pa.Array, dtype: type) -> np.ndarray:
            matrix = np.zeros(row_mask.shape, dtype)
            matrix[row_mask] = array.to_numpy(zero_copy_only=False)
            return matrix

        months = to_entity_matrix(batch[_MONTH], float)
        for column in self.columns:
            observed = to_entity_matrix(batch[column], float), to_entity_matrix(
                batch[column].is_valid(), bool
            )
            values, null_mask = (
                np.zeros((len(self.series), len(batch)), dtype)
                for dtype in (float, bool)
            )
            with np.errstate(all="ignore"):
                trends, nulls = _compute_trends(
                    *_fill_series_gaps(*observed, months, self.look_ahead), self.windows
                )
                for i, name in enumerate(self.series):
                    series_values = trends[name][row_mask]
                    values[i] = (
                        self.change(series_values) if self.change else series_values
                    )
                    if name in nulls and not self.zero_if_missing:
                        null_mask[i] = nulls[name][row_mask]
            yield values.T, null_mask.T


def _fill_series_gaps(
    values: np.ndarray, is_valid: np.ndarray, months: np.ndarray, look_ahead: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-fill an (entity, month) matrix, interpolating interior gaps if `look_ahead` is set.

    Return the filled values (0 before the first observation) and a mask of where each series has
    started.
    """
    n_months = values.shape[1]
    indices = np.arange(n_months)
    prev_idx = np.maximum.accumulate(np.where(is_valid, indices, -1), axis=1)
    has_started = prev_idx >= 0
    filled = np.where(has_started, np.take_along_axis(values, prev_idx, axis=1), 0.0)
    if look_ahead:
        next_idx = np.minimum.accumulate(
            np.where(is_valid, indices, n_months)[:, ::-1], axis=1
        )[:, ::-1]
        gaps = np.nonzero(has_started & ~is_valid & (next_idx < n_months))
        start = (gaps[0], prev_idx[gaps])
        end = (gaps[0], next_idx[gaps])
        scaled_delta = (values[end] - values[start]) * (months[gaps] - months[start])
        filled[gaps] += scaled_delta / (months[end] - months[start])
    return filled, has_started


def _compute_trends(
    values: np.ndarray, has_started: np.ndarray, windows: Sequence[int]
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Return each series as an (entity, month) matrix with nulls set to 0, plus the null masks."""
    n_months = values.shape[1]
    running_count = has_started.cumsum(axis=1).clip(1).astype(float)
    expanding_mean = (values + 0.0).cumsum(axis=1) / running_count
    tolerance = EPSILON * np.maximum(1, np.abs(expanding_mean))
    series = {"value": values, "total": expanding_mean}
    nulls = {"value": ~has_started}
    for k in windows:
        sums = np.zeros(values.shape)
        for lag in reversed(range(min(k, n_months))):
            sums[:, lag:] += values[:, : n_months - lag]
        moving_avg = sums / np.minimum(running_count, k) if k > 1 else values
        difference = moving_avg - expanding_mean
        # Match Spark's NaN semantics: no value is greater than NaN.
        difference = np.where(
            (np.abs(difference) <= tolerance) | np.isnan(tolerance), 0.0, difference
        )
        series[f"mav_{k}"], series[f"mav_{k}_vs_total"] = moving_avg, difference
        series[f"mav_{k}_trend"] = (difference > 0).astype(float) - (difference < 0)
        nulls[f"mav_{k}_trend"] = np.isnan(difference)
    return series, nulls


def _align_batches_by_entity(
    batches: Iterator[pa.RecordBatch], entity_col: str
) -> Iterator[pa.RecordBatch]:
    """Carry the last entity of each sorted batch over to the next, so no entity spans batches."""
    pending = next(batches, None)
    for batch in batches:
        if last_start := int(_entity_start_indices(pending[entity_col])[-1]):
            yield pending[:last_start]
        pending = pa.concat_batches([pending[last_start:], batch])
    if pending is not None:
        yield pending


def _entity_start_indices(entities: pa.Array) -> np.ndarray:
    return np.flatnonzero(np.diff(_encode_entities(entities).to_numpy(), prepend=-1))


def _encode_entities(entities: pa.Array) -> pa.Array:
    return entities.dictionary_encode(null_encoding="encode").indices


def _to_list_array(values: np.ndarray, null_mask: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
    validity = pa.py_buffer(np.packbits(~null_mask.ravel(), bitorder="little"))
    buffers = [validity, pa.py_buffer(values.ravel())]
    flat_values = pa.Array.from_buffers(pa.float64(), values.size, buffers)
    return pa.ListArray.from_arrays(offsets, flat_values)
