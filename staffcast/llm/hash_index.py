"""Extendible hash index of byte strings, persisted to shared storage.

A key's leading bits select a directory slot, which points to a bucket. Buckets that would exceed
one task's memory are split, and the directory doubles when a bucket's local depth exceeds the
global depth (Fagin, Nievergelt, Pippenger and Strong, 1979). Each bucket is a key range processed
by a single task. Hash collisions are resolved by chaining and byte comparison, so different
contents are never merged.

Splitting cannot fix skew caused by duplicates of a single byte string. Such buckets are spread over
overflow pages, one task per page, and a second pass compares only each page's distinct contents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staffcast.llm.texts import prefix_sums
from staffcast.sources.scratch import checkpoint

MAX_DEPTH = 22
"""Caps the directory at 2^22 slots to limit broadcast size. Supports 128 TB by default."""

_ENTRY_BYTES = 200
"""Task memory overhead per entry, excluding its content."""


@dataclass(frozen=True)
class ExtendibleHash:
    """Hash index keyed on `key_bits` bits of SHA-256. `bucket_bytes` limits content per task."""

    bucket_bytes: int = 32 << 20
    key_bits: int = 60

    def __post_init__(self):
        if not 0 <= self.key_bits <= 60:
            raise ValueError("key_bits must lie between 0 and 60")

    def build(self, df: DataFrame, index_dir: str) -> DataFrame:
        """Index (content binary, value) rows into a new `index_dir` and return the entries.

        Each row produces one entry with `value`, `sha256`, `key` and `link` (its index in the key's
        collision chain). Entries share (`key`, `link`) if and only if their contents are equal.
        `page` and `position` give the storage location. Pages are small, so `page` can be used to
        salt large groups.
        """
        hashed = df.withColumn("sha256", F.sha2("content", 256))
        prefix = F.conv(F.substring("sha256", 1, 15), 16, 10).cast("bigint")
        keyed = hashed.withColumn("key", F.shiftright(prefix, 60 - self.key_bits))

        slots = build_directory(*self._census(keyed))
        directory = _materialize_parquet(
            df.sparkSession.createDataFrame(slots), f"{index_dir}/directory"
        )
        depth = len(slots).bit_length() - 1
        paged = (
            keyed.withColumn("slot", self._leading_bits(depth))
            .join(F.broadcast(directory), "slot", "left")
            .withColumn(
                "page", F.expr("int(first_page + pmod(xxhash64(value), n_pages))")
            )
            .selectExpr(
                "page", "key", "sha256", "value", "content", "n_pages > 1 AS overflows"
            )
        )
        n_pages = slots["first_page"][-1].as_py() + slots["n_pages"][-1].as_py()
        entries = _materialize_parquet(
            _assign_links(paged.repartitionById(n_pages, "page")),
            f"{index_dir}/buckets",
        )

        n_overflowing = int((np.asarray(slots["n_pages"]) > 1).sum())
        if n_overflowing:
            entries = _merge_overflow_links(
                entries, n_overflowing, f"{index_dir}/overflow"
            )
        return entries.select("page", "position", "key", "link", "sha256", "value")

    def _leading_bits(self, depth: int) -> Column:
        return F.shiftright("key", self.key_bits - depth)

    def _census(self, keyed: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
        """Return row and byte counts per equal key range (a few per bucket) and bucket capacity."""
        max_depth = min(MAX_DEPTH, self.key_bits)
        size_observation = Observation()
        histogram = keyed.groupBy(self._leading_bits(max_depth).alias("cell")).agg(
            F.count("*").alias("n_rows"),
            F.sum(F.octet_length("content") + _ENTRY_BYTES).alias("n_bytes"),
        )
        histogram = checkpoint(
            histogram.observe(
                size_observation, F.expr("coalesce(sum(n_bytes), 1) AS total")
            )
        )
        total_bytes = size_observation.get["total"]
        parallelism = keyed.sparkSession.sparkContext.defaultParallelism
        capacity = min(self.bucket_bytes, math.ceil(total_bytes / parallelism))
        depth = min(max_depth, math.ceil(math.log2(total_bytes / capacity)) + 2)

        ranges = histogram.groupBy(F.shiftright("cell", max_depth - depth)).sum(
            "n_rows", "n_bytes"
        )
        range_ids, *sums = (np.asarray(column) for column in ranges.toArrow().columns)
        counts = np.zeros((2, 2**depth), np.int64)
        counts[:, range_ids] = sums
        return counts[0], counts[1], capacity


def build_directory(n_rows: np.ndarray, n_bytes: np.ndarray, capacity: int) -> pa.Table:
    """Start with one bucket and split until each fits `capacity` or covers a single key range.

    Returns one row per directory slot, with its bucket's local depth and page range.
    """
    row_offsets = prefix_sums(n_rows)
    byte_offsets = prefix_sums(n_bytes)
    n_ranges = len(n_rows)
    local_depth = np.zeros(1, np.int64)
    while True:
        slot_start = np.arange(0, n_ranges, n_ranges // len(local_depth))
        width = n_ranges >> local_depth
        start = slot_start // width * width
        bucket_bytes = byte_offsets[start + width] - byte_offsets[start]
        needs_split = (bucket_bytes > capacity) & (width > 1)
        if not needs_split.any():
            break
        local_depth += needs_split
        if 2 ** local_depth.max() > len(local_depth):
            local_depth = np.repeat(local_depth, 2)

    # Cap the page count at sqrt(rows) so the second pass reads at most one page's worth of rows.
    max_pages = np.sqrt(row_offsets[start + width] - row_offsets[start])
    n_pages = (
        np.ceil(np.minimum(bucket_bytes / capacity, max_pages)).clip(1).astype(np.int64)
    )
    first_page = np.cumsum(n_pages * (slot_start == start)) - n_pages
    slot = np.arange(len(local_depth))
    return pa.table(
        {
            "slot": slot,
            "local_depth": local_depth,
            "first_page": first_page,
            "n_pages": n_pages,
        }
    )


def _merge_overflow_links(
    entries: DataFrame, n_partitions: int, path: str
) -> DataFrame:
    """Renumber page-local links so they are consistent across a bucket's overflow pages."""
    representatives = entries.filter("content IS NOT NULL").selectExpr(
        "page", "key", "link AS page_link", "content", "false AS overflows"
    )
    link_mapping = _assign_links(representatives.repartition(n_partitions, "key"))
    link_mapping = _materialize_parquet(
        link_mapping.select("page", "key", "page_link", "link"), path
    )
    return (
        entries.withColumnRenamed("link", "page_link")
        .join(link_mapping, ["page", "key", "page_link"], "left")
        .withColumn("link", F.coalesce("link", "page_link"))
    )


def _assign_links(partitioned: DataFrame) -> DataFrame:
    schema = (
        partitioned.schema.toNullable().add("link", "integer").add("position", "long")
    )
    return partitioned.mapInArrow(_assign_partition_links, schema)


def _assign_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each row its chain index (`link`), keeping content only for second-pass comparison."""
    chains: dict[int, list[bytes]] = {}
    n_seen = 0
    for batch in batches:
        links = np.empty(len(batch), np.int32)
        is_new = np.zeros(len(batch), bool)
        for row, (key, scalar) in enumerate(
            zip(batch["key"].to_pylist(), batch["content"])
        ):
            chain = chains.setdefault(key, [])
            content = scalar.as_py()
            if content not in chain:
                chain.append(content)
                is_new[row] = True
            links[row] = chain.index(content)
        columns = dict(zip(batch.schema.names, batch.columns))
        needs_second_pass = is_new & np.asarray(batch["overflows"])
        columns["content"] = pc.if_else(needs_second_pass, batch["content"], None)
        yield pa.record_batch(
            columns | {"link": links, "position": n_seen + np.arange(len(batch))}
        )
        n_seen += len(batch)


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
