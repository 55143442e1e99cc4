"""Helpers for processing texts within a task as flat byte arrays, in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_BATCH_BYTES = 4 << 20


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to the UTF-8 bytes of `text`, in batches of about 4 MB."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_by_bytes(batch))

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply, return_type)(text.cast("binary"))


def split_by_bytes(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed `batch_bytes` by at most the size of their last text."""
    text_starts = flatten_to_bytes(texts)[1][:-1]
    batch_starts = np.flatnonzero(np.diff(text_starts // batch_bytes, prepend=-1))
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield texts[start:end]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero, which converts lengths to offsets."""
    return np.concatenate([[0], np.cumsum(values)])
