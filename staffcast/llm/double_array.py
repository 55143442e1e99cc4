"""Byte-level double-array trie (Aoe, 1989): one addition and one comparison per transition."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

DEAD, ROOT = 0, 1
NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which state s transitions on byte b to t = base[s] + b if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        children: dict[bytes, set[int]] = {}
        for key in values:
            for depth, byte in enumerate(key):
                children.setdefault(key[:depth], set()).add(byte)

        # Reserve the first 256 slots so that base offsets are never negative.
        base, check, value = {}, {}, {}
        queue, first_free = deque([(b"", ROOT)]), 256
        while queue:
            prefix, state = queue.popleft()
            value[state] = values.get(prefix, NO_VALUE)
            if labels := sorted(children.get(prefix, ())):
                while first_free in check:
                    first_free += 1
                offset = first_free - labels[0]
                while any(offset + label in check for label in labels):
                    offset += 1
                # Skip free slots far behind the current offset to keep the search short.
                first_free = max(first_free, offset + labels[0] - 32)
                base[state] = offset
                for label in labels:
                    check[offset + label] = state
                    queue.append((prefix + bytes([label]), offset + label))

        size = max(check, default=ROOT) + 257
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, NO_VALUE),
        )

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning DEAD where no transition exists."""
        targets = self.base[states] + data
        return np.where(self.check[targets] == states, targets, DEAD)


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
