"""Prediction by partial matching (PPM) with a static model.

Each byte is coded in the longest known context. If it was never seen in that context, an escape is
coded and the model backs off to the next shorter context, excluding the bytes already tried. Below
the empty context, the remaining bytes are uniformly distributed. Escapes use method C (Moffat,
"Implementing the PPM Data Compression Scheme", 1990): a context's escape count is the number of
distinct bytes that followed it.

A *gram* is a byte and its context packed into an integer: the length in the high bits, and the
bytes in the low bits, with the most recent byte least significant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from staffcast.llm.texts import flatten_to_bytes

MAX_ORDER = 6
LENGTH_SHIFT = 56

_WINDOW_BYTES = 2 << 20
_UNITS_PER_BIT = 2**24
"""Code lengths are summed as fixed-point integers so that results do not depend on batching."""


class ContextTree:
    """The contexts of one language, each with its next-byte counts.

    A context's parent is the context without its oldest byte. `grams` must be sorted and contain
    every suffix of each gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = grams, counts
        self.contexts, starts, n_bytes = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        self.escapes = np.where(n_bytes < 256, n_bytes, 0)
        self.mass = np.add.reduceat(counts, starts) + self.escapes
        # Exclusion: after an escape, this context's bytes no longer count toward the parent total.
        parent_idx, has_parent = _search_sorted_keys(grams, drop_oldest_byte(grams))
        self.ruled_out = np.add.reduceat(
            np.where(has_parent, counts[parent_idx], 1), starts
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        while len(pending):
            node, known = _search_sorted_keys(self.contexts, grams >> 8)
            gram_idx, seen = _search_sorted_keys(self.grams, grams)
            counts = np.where(seen, self.counts[gram_idx], self.escapes[node])
            bits[pending[known]] += np.log2(
                (self.mass[node] - excluded)[known] / counts[known]
            )
            excluded = np.where(known, self.ruled_out[node], 0)
            grams = drop_oldest_byte(grams)
            novel = ~seen & (grams == 0)
            bits[pending[novel]] += np.log2(256 - excluded[novel])
            backoff = ~seen & ~novel
            pending = pending[backoff]
            grams = grams[backoff]
            excluded = excluded[backoff]
        return bits


def code_lengths(
    trees: Sequence[ContextTree], texts: pa.Array, order: int
) -> np.ndarray:
    """Return the total code length, in bits, of each text (rows) under each tree (columns)."""
    data, offsets = flatten_to_bytes(texts)
    scaled_bits = np.zeros((len(texts), len(trees)), np.int64)
    for start, grams in iter_ngram_windows(data, offsets, order):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, rank = np.unique(
            np.asarray(encoded.dictionary), return_inverse=True
        )
        gram_idx = rank[np.asarray(encoded.indices)]
        bounds = np.clip(offsets - start, 0, len(grams))
        text_idx = np.flatnonzero(np.diff(bounds))
        for tree_idx, tree in enumerate(trees):
            costs = np.rint(tree.bits(unique_grams) * _UNITS_PER_BIT).astype(np.int64)
            scaled_bits[text_idx, tree_idx] += np.add.reduceat(
                costs[gram_idx], bounds[text_idx]
            )
    return scaled_bits / _UNITS_PER_BIT


def iter_ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's offset and the longest gram at each byte. Contexts never span texts."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, len(data), _WINDOW_BYTES):
        size = min(_WINDOW_BYTES, len(data) - start)
        packed_bytes = np.ndarray(size, ">i8", padded, offset=start, strides=1)
        grams = _last_bytes(packed_bytes, order + 1)
        for length in range(order, 0, -1):
            prefix_ends = offsets[:-1] - start + length - 1
            prefix_ends = prefix_ends[(prefix_ends >= 0) & (prefix_ends < size)]
            grams[prefix_ends] = _last_bytes(grams[prefix_ends], length)
        yield start, grams


def drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    """Return the grams with their oldest byte removed."""
    return _last_bytes(grams, (grams >> LENGTH_SHIFT) - 1)


def _last_bytes(values: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return (values & ((1 << 8 * length) - 1)) | (length << LENGTH_SHIFT)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries
