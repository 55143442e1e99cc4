"""Pairwise comparison within hash buckets of any size.

Large buckets are split into chunks, and each pair of chunks forms a *tile*. Any two members are
compared in exactly one tile, so bucket size needs no cap and a task holds only a few bounded tiles
at a time. Pairs are generated inside the task and never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.joins import lookup_join

CHUNK_ROWS = 1024

_COUNTED_PER_CHUNK = 64
"""Entries sampled per chunk to estimate bucket sizes. Most buckets hold one entry, so an exact
count would add a full shuffle. At this sample size, the probability of mistaking a two-chunk bucket
for a single chunk is below one in a billion."""

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def replicate_to_tiles(
    entries: DataFrame, bucket_keys: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Replicate each entry to its tiles. The `node` column identifies the bucket member.

    Adds `chunk`, `tile` and `within`, which flags the tile that compares a chunk with itself.
    Entries whose optional `settled` column is true need not be compared with each other. They are
    assigned to separate chunks, and no tile pairs two such chunks.

    The chunk count is an estimate. It affects which tile compares a pair, but no pair is missed.
    """
    is_settled = "settled <=> true" if "settled" in entries.columns else "false"
    sample_interval = max(1, chunk_rows // _COUNTED_PER_CHUNK)
    n_open = F.expr(
        f"greatest(ceil(count_if(NOT {is_settled}) * {sample_interval} / {chunk_rows}), 1)"
    )
    split_buckets = (
        entries.filter(f"{is_settled} OR pmod(hash(node), {sample_interval}) = 0")
        .groupBy(*bucket_keys)
        .agg(
            n_open.alias("n_open"),
            F.expr(f"ceil(count_if({is_settled}) / {chunk_rows}) AS n_settled"),
        )
        .filter("n_open > 1 OR n_settled > 0")
    )
    chunk_sql = f"if({is_settled}, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))"
    return (
        lookup_join(entries, split_buckets, bucket_keys)
        .fillna({"n_open": 1, "n_settled": 0})
        .withColumn("chunk", F.expr(chunk_sql))
        .withColumn(
            "last_partner", F.expr(f"n_open + if({is_settled}, 0, n_settled) - 1")
        )
        .withColumn("partner", F.expr("explode(sequence(0, last_partner))"))
        .withColumn(
            "tile", F.expr("greatest(chunk, partner) * n_open + least(chunk, partner)")
        )
        .withColumn("within", F.expr("chunk = partner"))
        .drop("settled", "n_open", "n_settled", "last_partner", "partner")
    )


def compare_in_tiles(
    tiled: DataFrame,
    bucket_keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `compare` with each batch of complete tiles and the row indices of its pairs."""
    keys = [*bucket_keys, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches, keys):
            yield compare(rows, _generate_pairs(rows, keys))

    return (
        tiled.repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
        .mapInArrow(compare_partition, schema)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield complete tiles, buffering each batch's last tile as it may continue in the next."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = _run_bounds(rows, keys)[0][-1]
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered


def _generate_pairs(rows: pa.RecordBatch, keys: list[str]) -> Pairs:
    """Yield index arrays pairing each row with its first candidate, then its second, and so on."""
    _, tile_end = _run_bounds(rows, keys)
    _, chunk_end = _run_bounds(rows, [*keys, "chunk"])
    left = np.arange(len(rows))
    right = np.where(np.asarray(rows["within"]), left + 1, chunk_end)
    while (in_tile := right < tile_end[left]).any():
        left, right = left[in_tile], right[in_tile]
        yield left, right
        right = right + 1


def _run_bounds(rows: pa.RecordBatch, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each row's run of equal keys."""
    changes = np.any(
        [np.asarray(pc.not_equal(rows[k][1:], rows[k][:-1])) for k in keys], axis=0
    )
    bounds = np.flatnonzero(np.concatenate([[True], changes, [True]]))
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
        bounds[1:], np.diff(bounds)
    )
