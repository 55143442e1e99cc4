"""Sorted value counts for many features at once, stored in bounded-size blocks.

Exact percentiles, AUC, tree splits and logistic fits can all be computed from per-class value
counts. A frequency table holds those counts for every feature and label, and is built as follows:

1. Each task pre-aggregates its input, so a hot value produces a single entry.
2. Each feature is range-partitioned at approximate quantiles, which only affect load balancing.
3. The segments of each range are shuffled together and merged into a block. Features with very
   many blocks repeat steps 2 and 3 over several rounds to avoid tiny segments.
4. A window over the block sizes computes each block's row offset.

Derived features are many times larger than their source columns (stems), so the stems are shuffled
before step 1. A task that receives an entire stem runs steps 2 and 3 locally. For a larger stem,
each task emits one sorted run, which serializes far more compactly than the unmerged segments.

Each block is one row, so later passes incur NumPy cost per value and Spark overhead per block.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.text import string_literal
from staffcast.limits import Limits, estimate_partitions
from staffcast.operators.blocks import (
    MAX_FOLDS,
    MAX_SLOTS,
    SLOT_BITS,
    ValueCounts,
    BlockSample,
)
from staffcast.operators.feature_set import PART, FeatureSet
from staffcast.operators.joins import Lookup, lookup_join
from staffcast.operators.records import (
    Record,
    tree_sum,
    as_matrix,
    rebatch,
    map_batches,
    repartition_and_map,
    map_groups,
    map_records,
)
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import literal_table

ALL_ROWS = "*"
"""The implicit label in slot 0 of every frequency table. All rows belong to its class 0."""

_CHUNK_VALUES = 8_000_000
_SEGMENT_VALUES = 100_000
_FAN_OUT = 64
_SAMPLES_PER_RANGE = 64
_BLOCK_KEYS = ("feature", "block")
_SEGMENT_SCHEMA = "feature string, block bigint, entries binary"
_SEGMENT_STATS_SCHEMA = (
    f"{_SEGMENT_SCHEMA}, sizes array<bigint>, lows array<double>, highs array<double>"
)


@dataclass(frozen=True)
class FrequencyTable:
    blocks: DataFrame
    features: tuple[str, ...]
    slots: tuple[str, ...]
    labels: tuple[str, ...]
    """The active labels, which operations on this table apply to."""
    n_folds: int
    blocks_per_feature: int

    def for_labels(self, *labels: str) -> FrequencyTable:
        return replace(self, labels=labels)

    def for_features(self, features: Collection[str]) -> FrequencyTable:
        if len(features) == len(self.features):
            return self
        names = ", ".join([*map(string_literal, features), "NULL"])
        blocks = self.blocks.filter(f"feature IN ({names})")
        return replace(self, blocks=blocks, features=tuple(features))

    def without_folds(self) -> FrequencyTable:
        return replace(self, n_folds=1)

    def pairs(self) -> DataFrame:
        """Return every (feature, label) pair, including pairs with no rows."""
        pairs = [(feature, label) for feature in self.features for label in self.labels]
        return literal_table(
            self.blocks.sparkSession, pairs, "feature string, label string"
        )

    def sizes(self) -> DataFrame:
        """Return every (feature, label) pair with `n`, the count of rows where both are present."""
        label_structs = ", ".join(
            f"struct({string_literal(label)} AS label, total[{2 * i}] + total[{2 * i + 1}] AS n)"
            for i, label in enumerate(self.slots)
        )
        counts = self.blocks.selectExpr(
            "feature", f"inline(array({label_structs}))"
        ).distinct()
        return self.pairs().join(counts, ["feature", "label"], "left").fillna(0, ["n"])

    def map(
        self, func: Callable[[BlockSample], Iterable[Record]], schema: str
    ) -> DataFrame:
        """Apply `func` to each block once per label, adding `feature`, `label` and `block` keys."""
        slots = {label: self.slots.index(label) for label in self.labels}
        n_folds = self.n_folds

        def map_block(block: Record) -> Iterator[Record]:
            for sample in _iter_block_samples(block, slots, n_folds):
                keys = {
                    "feature": sample.feature,
                    "label": sample.label,
                    "block": block["block"],
                }
                for result in func(sample):
                    yield keys | result

        keyed_schema = f"feature string, label string, block bigint, {schema}"
        return map_records(self.blocks, map_block, keyed_schema)

    def sum(self, func: Callable[[BlockSample], np.ndarray | None]) -> DataFrame:
        """Sum the arrays from `func` per (feature, label) pair into `sums`, as float64 bytes."""

        def compute_partial_sum(sample: BlockSample) -> Iterator[Record]:
            if (array := func(sample)) is not None:
                yield {"sums": np.asarray(array, np.float64).tobytes()}

        partial_sums = self.map(compute_partial_sum, "sums binary")
        return tree_sum(
            partial_sums, ["feature", "label"], self.blocks_per_feature
        ).drop("block")


def count_values(
    features: FeatureSet,
    labels: Sequence[str] | Mapping[str, Column] = (),
    n_folds: int = 1,
    fold_order: Sequence[str] = (),
) -> FrequencyTable:
    """Count the finite values of every feature by class, for nullable 0/1 labels.

    The rows of each feature, label and class are split into `n_folds` contiguous folds, larger
    folds first. The `fold_order` columns must define a unique row order.
    """
    label_cols = (
        labels
        if isinstance(labels, Mapping)
        else {label: F.col(label) for label in labels}
    )
    slots = {ALL_ROWS: F.lit(0), **label_cols}
    if len(slots) > MAX_SLOTS or n_folds > MAX_FOLDS:
        raise ValueError(
            f"a tally holds at most {MAX_SLOTS - 1} labels and {MAX_FOLDS} folds"
        )
    spark = features.frame.sparkSession
    n_tasks = estimate_partitions(spark, features.n_rows * len(features.names))
    block_values = Limits.of(spark).block_values
    n_blocks = max(1, math.ceil(features.n_rows / block_values))

    context_cols = (
        [*fold_order, *({PART} & set(features.context))] if n_folds > 1 else []
    )
    encoded = features.with_context(_encode_labels(slots.values()), context_cols)
    if n_folds > 1:
        runs = _build_ordered_runs(encoded, len(slots), fold_order, n_tasks)
        segments = _build_fold_segments(runs, n_folds)
        materialized = runs.selectExpr("feature", "0L AS block", "entries")
        blocks = _range_partition_into_blocks(
            segments, materialized, n_blocks, block_values, len(slots), n_tasks
        )
    else:
        blocks = _build_blocks(encoded, n_blocks, block_values, len(slots), n_tasks)
    with_offsets = (
        _add_block_offsets(blocks, len(slots))
        if n_blocks > 1
        else _add_single_block_offsets(blocks, len(slots))
    )
    return FrequencyTable(
        with_offsets,
        tuple(features.names),
        tuple(slots),
        tuple(label_cols),
        n_folds,
        n_blocks,
    )


def pack_counts(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize ascending, distinct finite values and their row counts for `merge_counts`."""
    return (
        ValueCounts(values, np.ones(len(values), np.int64), counts).pack()
        if len(values)
        else b""
    )


def unpack_values(packed: bytes) -> np.ndarray:
    return ValueCounts.unpack(packed).values if packed else np.empty(0)


def merge_counts(
    counts: DataFrame, features: Sequence[str], max_values: int
) -> FrequencyTable:
    """Merge materialized rows of `feature` and `entries` into an unlabelled frequency table.

    `entries` comes from `pack_counts`, with at most `max_values` values in total per feature.
    """
    spark = counts.sparkSession
    n_tasks = estimate_partitions(spark, max_values * len(features))
    block_values = Limits.of(spark).block_values
    n_blocks = max(1, math.ceil(max_values / block_values))
    segments = counts.filter("length(entries) > 0").selectExpr(
        "string(feature) AS feature", "0L AS block", "entries"
    )
    blocks = _range_partition_into_blocks(
        segments, segments, n_blocks, block_values, 1, n_tasks
    )
    with_offsets = (
        _add_block_offsets(blocks, 1)
        if n_blocks > 1
        else _add_single_block_offsets(blocks, 1)
    )
    return FrequencyTable(with_offsets, tuple(features), (ALL_ROWS,), (), 1, n_blocks)


def _encode_labels(labels: Iterable[Column]) -> Column:
    bit_fields = [
        F.when(label == 0, 1 << SLOT_BITS * slot).when(
            label == 1, 2 << SLOT_BITS * slot
        )
        for slot, label in enumerate(labels)
    ]
    return sum(field.otherwise(0).cast("long") for field in bit_fields).alias("code")


def _build_blocks(
    encoded: FeatureSet, n_blocks: int, block_values: int, n_slots: int, n_tasks: int
) -> DataFrame:
    """Build and checkpoint the blocks of a frequency table without folds."""
    if encoded.expansion is None or encoded.expansion.by_stem is None:
        segments = _build_segments(encoded)
    else:
        task_values = Limits.of(encoded.frame.sparkSession).task_values
        n_shards = max(
            1, math.ceil(encoded.n_rows * len(encoded.suffixes) / task_values)
        )
        runs = _count_by_stem(
            encoded, n_shards, math.ceil(n_blocks / n_shards), n_slots
        )
        if n_shards == 1:
            return checkpoint(runs)
        segments = runs.selectExpr("feature", "0L AS block", "entries")
    segments = checkpoint(segments) if n_blocks > 1 else segments
    return _range_partition_into_blocks(
        segments, segments, n_blocks, block_values, n_slots, n_tasks
    )


def _build_segments(encoded: FeatureSet) -> DataFrame:
    suffixes = encoded.suffixes
    chunk_rows = _rows_per_chunk(encoded)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        return _count_batch_values(rebatch(batches, chunk_rows), suffixes)

    return map_batches(encoded.frame, count_partition, _SEGMENT_SCHEMA)


def _count_batch_values(
    batches: Iterator[pa.RecordBatch], suffixes: Sequence[str]
) -> Iterator[Record]:
    for group in _iter_stem_groups(batches):
        for feature, entries in _iter_feature_values(group, suffixes):
            yield {
                "feature": feature,
                "block": 0,
                "entries": ValueCounts.merge([entries]).pack(),
            }


def _count_by_stem(
    encoded: FeatureSet, n_shards: int, n_ranges: int, n_slots: int
) -> DataFrame:
    """Split each stem into `n_shards` shards and count their features into `n_ranges` blocks each."""
    spark = encoded.frame.sparkSession
    suffixes = encoded.suffixes
    limits = Limits.of(spark)
    column_chunks, expand, _ = encoded.expansion.by_stem(
        encoded.expansion.source, ["code"]
    )

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        # Buffered segments stay serialized and hold at most about `task_values` values in total.
        buffered = defaultdict(list)
        for segment in _count_batch_values(expand(batches), suffixes):
            buffered[segment["feature"]].append(segment["entries"])
        for feature in list(buffered):
            for block, segments in _partition_by_value_range(
                buffered.pop(feature), n_ranges
            ).items():
                merged = _merge(segments, limits.block_values, n_slots)
                yield {"feature": feature, "block": block} | merged

    n_runs = n_shards * len(encoded.stems)
    runs_per_task = max(
        1, limits.task_values * n_shards // max(1, encoded.n_rows * len(suffixes))
    )
    n_tasks = max(
        math.ceil(n_runs / runs_per_task), spark.sparkContext.defaultParallelism
    )
    stem_index = F.array_position(F.lit(list(encoded.stems)), F.col("stem")) - 1
    run_id = F.spark_partition_id() % n_shards * len(encoded.stems) + stem_index
    # Assign partitions explicitly: hash partitioning on so few keys would cause heavy skew.
    partition_id = F.expr(f"run_no * {n_tasks} DIV {n_runs}")
    return repartition_and_map(
        column_chunks.withColumn("run_no", run_id),
        partition_id,
        count_shard,
        _SEGMENT_STATS_SCHEMA,
        n_tasks,
    )


def _partition_by_value_range(
    segments: list[bytes], n_ranges: int
) -> dict[int, list[bytes]]:
    """Split a feature's segments into value ranges of similar entry count, keyed by range ID."""
    if n_ranges == 1:
        return {0: segments}
    values = np.concatenate([unpack_values(segment) for segment in segments])
    boundaries = np.quantile(values, np.arange(1, n_ranges) / n_ranges, method="lower")
    ranges = defaultdict(list)
    for segment in segments:
        for range_id, part in _split_segment(segment, boundaries):
            ranges[range_id].append(part)
    return ranges


def _build_ordered_runs(
    encoded: FeatureSet, n_slots: int, sort_cols: Sequence[str], n_tasks: int
) -> DataFrame:
    """Checkpoint each feature as runs of consecutive rows, spanning sort keys `first` to `last`.

    Runs are built within the existing partitions. Rows are shuffled only if those runs overlap.
    """
    suffixes = encoded.suffixes
    chunk_rows = _rows_per_chunk(encoded)
    sort_keys = [(column, "ascending") for column in sort_cols]

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        first_run_id = TaskContext.get().partitionId() << 32
        for run_id, group in enumerate(
            _iter_stem_groups(rebatch(batches, chunk_rows)), first_run_id
        ):
            group = group.take(
                pc.sort_indices(group, sort_keys, null_placement="at_start")
            )
            first, last = (
                group.select(list(sort_cols)).take([0, len(group) - 1]).to_pylist()
            )
            for feature, entries in _iter_feature_values(group, suffixes):
                run = {
                    "feature": feature,
                    "number": run_id,
                    "first": first,
                    "last": last,
                }
                yield run | {"entries": entries.pack()} | entries.outline(n_slots)

    key_type = f"struct<{encoded.frame.select(*sort_cols).schema.toNullable().toDDL()}>"
    schema = f"""feature string, number bigint, first {key_type}, last {key_type}, entries binary,
                 sizes array<bigint>"""
    runs = checkpoint(map_batches(encoded.frame, build_runs, schema))
    previous_last = F.lag("last").over(Window.partitionBy("feature").orderBy("first"))
    if (
        runs.select((previous_last >= F.col("first")).alias("overlap"))
        .filter("overlap")
        .isEmpty()
    ):
        return runs
    repartitioned = encoded.frame.drop(PART).repartitionByRange(
        n_tasks, "stem", *sort_cols
    )
    return checkpoint(
        map_batches(
            repartitioned.sortWithinPartitions("stem", *sort_cols), build_runs, schema
        )
    )


def _build_fold_segments(runs: DataFrame, n_folds: int) -> DataFrame:
    """Compute the fold boundaries of each class, then count each run's values by fold."""

    def count_by_fold(run: Record) -> Iterator[Record]:
        entries = ValueCounts.unpack(run["entries"])
        codes = entries.codes.copy()
        starts = np.array(run["starts"] or [], int).reshape(-1, 2)
        for cell in np.unique(starts[:, 0]):
            slot, label_value = divmod(cell, 2)
            indices = np.flatnonzero(entries.cells(slot) == label_value)
            folds = np.bincount(
                starts[starts[:, 0] == cell, 1], minlength=len(indices)
            ).cumsum()
            codes[indices] += (2 * folds[: len(indices)]) << SLOT_BITS * slot
        counts = ValueCounts.merge([entries._replace(codes=codes)])
        yield {"feature": run["feature"], "block": 0, "entries": counts.pack()}

    keyed_runs = runs.withColumn("place", F.struct("first", "number"))
    window_prefix = (
        "PARTITION BY feature, cell ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    offset_expr = (
        f"fold * (total DIV {n_folds}) + least(fold, total % {n_folds}) - before"
    )
    starts = (
        keyed_runs.selectExpr("feature", "place", "posexplode(sizes) AS (cell, size)")
        .filter("cell >= 2")
        .selectExpr(
            "*",
            f"sum(size) OVER ({window_prefix} CURRENT ROW) - size AS before",
            f"sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
        .withColumn("fold", F.expr(f"explode(sequence(1, {n_folds - 1}))"))
        .withColumn("row_no", F.expr(offset_expr))
        .filter("row_no >= 0 AND row_no < size")
        .groupBy("feature")
        .agg(F.expr("collect_list(struct(place, cell, row_no)) AS starts"))
    )
    # A fold that started in an earlier run gets offset 0 in the current run.
    starts_expr = """flatten(transform(filter(starts, start -> start.place <= place),
        start -> array(start.cell, if(start.place = place, start.row_no, 0)))) AS starts"""
    joined = lookup_join(keyed_runs, starts, ["feature"]).selectExpr(
        "feature", "entries", starts_expr
    )
    return map_records(joined, count_by_fold, _SEGMENT_SCHEMA)


def _rows_per_chunk(features: FeatureSet) -> int:
    return max(
        1,
        min(
            _CHUNK_VALUES // len(features.suffixes),
            _SEGMENT_VALUES * len(features.stems),
        ),
    )


def _iter_stem_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the rows of each batch by stem and, if available, by input file split."""
    for batch in batches:
        group_ids = batch["stem"].dictionary_encode().indices.to_numpy().astype(int)
        if PART in batch.schema.names:
            group_ids = (
                group_ids * len(batch)
                + batch[PART].dictionary_encode().indices.to_numpy()
            )
        if (np.diff(group_ids) < 0).any():
            order = group_ids.argsort(kind="stable")
            batch, group_ids = batch.take(order), group_ids[order]
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], None])
        )


def _iter_feature_values(
    batch: pa.RecordBatch, suffixes: Sequence[str]
) -> Iterator[tuple[str, ValueCounts]]:
    """Yield each feature's finite values in row order, from a batch with a single stem."""
    stem = batch["stem"][0].as_py()
    codes = batch["code"].to_numpy()
    for suffix, column in zip(suffixes, as_matrix(batch["values"]).T):
        # Adding 0 normalizes -0.0 to 0.0.
        column = column + 0.0
        is_finite = np.isfinite(column)
        if n := np.count_nonzero(is_finite):
            yield stem + suffix, ValueCounts(
                column[is_finite], codes[is_finite], np.ones(n, np.int64)
            )


def _range_partition_into_blocks(
    segments: DataFrame,
    materialized: DataFrame,
    n_blocks: int,
    block_values: int,
    n_slots: int,
    n_tasks: int,
) -> DataFrame:
    """Split the value ranges until each fits in one block. Larger ranges are sharded across tasks.

    Boundaries are sampled from `materialized`, which holds the values of `segments` in any order.
    """
    if n_blocks == 1:
        return checkpoint(_merge_segments(segments, 1, block_values, n_slots, n_tasks))
    blocks_per_range = n_blocks
    while blocks_per_range > 1:
        n_ranges = min(blocks_per_range, _FAN_OUT)
        blocks_per_range = math.ceil(blocks_per_range / n_ranges)
        subranges = _split_ranges(
            segments, materialized, n_ranges, blocks_per_range * block_values
        )
        merged = _merge_segments(
            subranges, blocks_per_range, block_values, n_slots, n_tasks
        )
        segments = materialized = checkpoint(merged)
    return materialized


def _split_ranges(
    segments: DataFrame, materialized: DataFrame, n_ranges: int, range_size: int
) -> DataFrame:
    """Split every range into `n_ranges` subranges of at most about `range_size` entries."""
    sample_rate = _SAMPLES_PER_RANGE / range_size

    def sample_values(segment: Record) -> Iterator[Record]:
        values = ValueCounts.unpack(segment["entries"]).values
        mask = (
            np.random.default_rng(zlib.crc32(segment["entries"])).random(len(values))
            < sample_rate
        )
        yield segment | {"probes": values[mask]}

    def split_at_boundaries(segment: Record) -> Iterator[Record]:
        for range_id, part in _split_segment(
            segment["entries"], segment["edges"] or []
        ):
            block = segment["block"] * n_ranges + range_id
            yield {"feature": segment["feature"], "block": block, "entries": part}

    quantiles = ", ".join(f"{step / n_ranges!r}D" for step in range(1, n_ranges))
    boundaries = (
        map_records(
            materialized,
            sample_values,
            "feature string, block bigint, probes array<double>",
        )
        .select(*_BLOCK_KEYS, F.explode("probes").alias("probe"))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.expr(
                f"percentile_approx(probe, array({quantiles}), {16 * n_ranges}) AS edges"
            )
        )
    )
    # The join materializes the boundaries, so splits are deterministic across task retries.
    return map_records(
        lookup_join(segments, boundaries, _BLOCK_KEYS),
        split_at_boundaries,
        _SEGMENT_SCHEMA,
    )


def _split_segment(
    segment: bytes, boundaries: Sequence[float]
) -> Iterator[tuple[int, bytes]]:
    """Split a segment at the boundaries and yield each part with its range ID."""
    entries = ValueCounts.unpack(segment)
    range_ids, starts = np.unique(
        np.searchsorted(boundaries, entries.values), return_index=True
    )
    for range_id, start, stop in zip(range_ids.tolist(), starts, [*starts[1:], None]):
        yield range_id, ValueCounts(*(array[start:stop] for array in entries)).pack()


def _merge_segments(
    segments: DataFrame, n_shards: int, block_values: int, n_slots: int, n_tasks: int
) -> DataFrame:
    """Merge the segments of each range into at most `n_shards` rows."""

    def merge_group(group: Iterator[Record]) -> Record:
        return _merge((segment["entries"] for segment in group), block_values, n_slots)

    salted = segments.withColumn(
        "share", F.expr(f"pmod(hash(spark_partition_id()), {n_shards})")
    )
    return map_groups(
        salted, [*_BLOCK_KEYS, "share"], merge_group, _SEGMENT_STATS_SCHEMA, n_tasks
    )


def _merge(segments: Iterable[bytes], block_values: int, n_slots: int) -> Record:
    buffered, n_unmerged = [], 0
    for segment in segments:
        buffered.append(ValueCounts.unpack(segment))
        n_unmerged += len(buffered[-1].values)
        if n_unmerged > block_values:
            buffered = [ValueCounts.merge(buffered)]
            n_unmerged = 0
    entries = ValueCounts.merge(buffered)
    return {"entries": entries.pack()} | entries.outline(n_slots)


def _add_block_offsets(blocks: DataFrame, n_slots: int) -> DataFrame:
    """Add block offsets and per-feature totals and bounds. The windows read only block stats."""
    window_prefix = (
        "PARTITION BY feature ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    over_preceding = f"OVER ({window_prefix} 1 PRECEDING)"
    over_all = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"

    def array_expr(template: str, length: int) -> str:
        return f"array({', '.join(template.format(index) for index in range(length))})"

    offsets = blocks.selectExpr(
        *_BLOCK_KEYS,
        array_expr(f"coalesce(sum(sizes[{{}}]) {over_preceding}, 0)", 2 * n_slots)
        + " AS before",
        array_expr(f"sum(sizes[{{}}]) {over_all}", 2 * n_slots) + " AS total",
        array_expr(
            f"coalesce(max(highs[{{}}]) {over_preceding}, double('-inf'))", n_slots
        )
        + " AS previous",
        array_expr(f"min(lows[{{}}]) {over_all}", n_slots) + " AS lowest",
        array_expr(f"max(highs[{{}}]) {over_all}", n_slots) + " AS highest",
    )
    lookup = Lookup.of(offsets, _BLOCK_KEYS)
    with_offsets = lookup.join(blocks.select(*_BLOCK_KEYS, "entries"))
    # Checkpoint after a shuffle join so that later passes do not repeat the shuffle.
    return with_offsets if lookup.is_small else checkpoint(with_offsets)


def _add_single_block_offsets(blocks: DataFrame, n_slots: int) -> DataFrame:
    """Fast path for `_add_block_offsets` when every feature fits in one block."""
    return blocks.selectExpr(
        *_BLOCK_KEYS,
        "entries",
        f"array_repeat(0L, {2 * n_slots}) AS before",
        "sizes AS total",
        f"array_repeat(double('-inf'), {n_slots}) AS previous",
        "lows AS lowest",
        "highs AS highest",
    )


def _iter_block_samples(
    block: Record, slots: Mapping[str, int], n_folds: int
) -> Iterator[BlockSample]:
    feature = block["feature"]
    entries = ValueCounts.unpack(block["entries"]).labelled(slots.values())
    before, total = (
        np.array(block[name], float).reshape(-1, 2) for name in ("before", "total")
    )
    for label, slot in slots.items():
        values, counts = entries.counts(slot, n_folds)
        if len(values):
            bounds = (block[name][slot] for name in ("previous", "lowest", "highest"))
            yield BlockSample(
                feature, label, values, counts, before[slot], total[slot], *bounds
            )
