"""Task-local view of a frequency table: sorted values with counts per label, class and fold."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from staffcast.operators.packing import (
    decimal_scale,
    delta_decode,
    pack_integers,
    delta_encode,
    unpack_integers,
)
from staffcast.operators.records import Record

# A row's code has a SLOT_BITS-wide bit field per label: 0 if missing, else 1 + class + 2 * fold.
SLOT_BITS = 5
MAX_SLOTS = 63 // SLOT_BITS
MAX_FOLDS = (2**SLOT_BITS - 1) // 2


class ValueCounts(NamedTuple):
    """Counts for one feature: `weights[i]` rows have value `values[i]` and code `codes[i]`."""

    values: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> ValueCounts:
        scale, deltas, code_indices, codes, weights = unpack_integers(packed)
        return cls(delta_decode(deltas, scale[0]), codes.take(code_indices), weights)

    @classmethod
    def merge(cls, partials: Iterable[ValueCounts]) -> ValueCounts:
        """Sort by value and sum the weights of entries with the same value and code."""
        values, codes, weights = map(np.concatenate, zip(*partials))
        if merged := _merge_as_integers(values, codes, weights):
            return merged
        order = np.lexsort((codes, values))
        values, codes = values[order], codes[order]
        group_starts = np.flatnonzero(_change_mask(values) | _change_mask(codes))
        return cls(
            values[group_starts],
            codes[group_starts],
            np.add.reduceat(weights[order], group_starts),
        )

    def pack(self) -> bytes:
        """Serialize the three arrays losslessly, using a few bytes per entry."""
        deltas, scale = delta_encode(self.values)
        return pack_integers(
            [np.array([scale]), deltas, *pd.factorize(self.codes), self.weights]
        )

    def cells(self, slot: int) -> np.ndarray:
        """Decode class + 2 * fold for the label in `slot`, or -1 where that label is missing."""
        return ((self.codes >> SLOT_BITS * slot) & (2**SLOT_BITS - 1)) - 1

    def labelled(self, slots: Iterable[int]) -> ValueCounts:
        """Filter to the entries that have a label in any of `slots`."""
        has_label = (
            self.codes & sum((2**SLOT_BITS - 1) << SLOT_BITS * slot for slot in slots)
        ) != 0
        if has_label.all():
            return self
        labelled_indices = np.flatnonzero(has_label)
        return ValueCounts(*(array.take(labelled_indices) for array in self))

    def counts(self, slot: int, n_folds: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct values and counts[fold, class, value] for a label. Requires sorted entries."""
        labelled = self.labelled([slot])
        cells = labelled.cells(slot)
        values = labelled.values
        weights = labelled.weights
        is_new_value = _change_mask(values)
        distinct = values[is_new_value]
        bins = (
            (cells if n_folds > 1 else cells & 1) * len(distinct)
            + np.cumsum(is_new_value)
            - 1
        )
        counts = np.bincount(bins, weights, 2 * n_folds * len(distinct))
        return distinct, counts.reshape(n_folds, 2, len(distinct))

    def outline(self, n_slots: int) -> Record:
        """Return the summary that other blocks need: class counts and value range per slot."""
        code_indices, codes = pd.factorize(self.codes)
        code_min = np.full(len(codes), np.inf)
        code_max = np.full(len(codes), -np.inf)
        np.minimum.at(code_min, code_indices, self.values)
        np.maximum.at(code_max, code_indices, self.values)
        code_counts = ValueCounts(
            code_min, codes, np.bincount(code_indices, self.weights)
        )
        class_counts, min_values, max_values = [], [], []
        for slot in range(n_slots):
            cells = code_counts.cells(slot)
            cell_counts = np.bincount(cells + 1, code_counts.weights, 3)
            class_counts += [int(cell_counts[1::2].sum()), int(cell_counts[2::2].sum())]
            min_values.append(code_min[cells >= 0].min(initial=np.inf))
            max_values.append(code_max[cells >= 0].max(initial=-np.inf))
        return {"sizes": class_counts, "lows": min_values, "highs": max_values}


class BlockSample(NamedTuple):
    """One block's counts for a (feature, label) pair, with its global offsets and totals."""

    feature: str
    label: str
    values: np.ndarray
    """Distinct values in ascending order, disjoint from those of other blocks."""
    fold_counts: np.ndarray
    """Row counts by fold, class and value."""
    before: np.ndarray
    """Row count per class in the preceding blocks, which hold smaller values."""
    total: np.ndarray
    """Row count per class across all blocks."""
    previous: float
    """The maximum value in the preceding blocks, or negative infinity if there is none."""
    lowest: float
    highest: float

    @property
    def counts(self) -> np.ndarray:
        """Row counts by class and value."""
        return (
            self.fold_counts[0]
            if len(self.fold_counts) == 1
            else self.fold_counts.sum(axis=0)
        )


def _merge_as_integers(
    values: np.ndarray, codes: np.ndarray, weights: np.ndarray
) -> ValueCounts | None:
    """Fast path of `ValueCounts.merge` for values with few decimal places.

    Packs value, code and weight into one integer, or returns None if they do not fit. Sorting the
    packed integers is several times faster than an indirect sort on two keys.
    """
    if not len(values) or (scale := decimal_scale(values)) is None:
        return None
    keys = np.rint(values * scale).astype(np.int64)
    min_key = keys.min()
    keys -= min_key
    code_indices, distinct_codes = pd.factorize(codes, sort=True)
    code_bits = int(code_indices.max()).bit_length()
    weight_bits = int(weights.max()).bit_length()
    if int(keys.max()).bit_length() + code_bits + weight_bits > 63:
        return None
    for field, n_bits in ((code_indices, code_bits), (weights, weight_bits)):
        keys <<= n_bits
        keys |= field
    keys.sort()
    weights = keys & (2**weight_bits - 1)
    keys >>= weight_bits
    group_starts = np.flatnonzero(_change_mask(keys))
    keys = keys.take(group_starts)
    return ValueCounts(
        ((keys >> code_bits) + min_key) / scale,
        distinct_codes.take(keys & (2**code_bits - 1)),
        np.add.reduceat(weights, group_starts),
    )


def _change_mask(array: np.ndarray) -> np.ndarray:
    mask = np.ones(len(array), bool)
    np.not_equal(array[1:], array[:-1], out=mask[1:])
    return mask
