"""Multiprobe cross-polytope LSH for angular distance.

Each hash applies a pseudo-random rotation to a vector and returns the nearest signed axis.
The rotation applies random signs and a fast Hadamard transform three times (Andoni, Indyk,
Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES = 64
"""Number of axes per hash. Shorter vectors are zero-padded and longer ones are truncated after
rotation, so the bucket count and recall are independent of the vector dimension."""


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `n_tables` independent tables, whose bucket codes each combine `n_hashes` hashes.

    In each table, a vector is indexed in one bucket and probes the `n_probes` most likely buckets,
    starting with its own. Five hashes give at least 34 billion buckets, so unrelated vectors rarely
    collide, even with a billion vectors.
    """

    n_tables: int = 11
    n_hashes: int = 5
    n_probes: int = 4
    seed: int = 42

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes with shape (vectors, tables, probes)."""
        n_axes = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((n_axes, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        shape = (self.n_tables, self.n_hashes, 3, n_axes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._table_probes(padded, rotations) for rotations in signs], axis=1
        )

    def _table_probes(self, padded: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Find one table's lowest-cost bucket codes by beam search, adding one hash at a time.

        The cost of an axis is the squared gap between its coordinate's magnitude and the largest.
        """
        n = padded.shape[1]
        codes, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1), np.float32)
        for signs in rotations:
            rotated = rotate(padded, signs)[:_AXES].T
            vertices, scores = _closest_vertices(rotated, self.n_probes)
            axis_costs = (scores[:, :1] - scores) ** 2
            # An odd base ensures that every hash still contributes when a code overflows 64 bits.
            codes = (
                codes[:, :, None] * (2 * _AXES + 1) + vertices[:, None, :]
            ).reshape(n, -1)
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(n, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(array, best_indices, 1) for array in (codes, costs)
            )
        return codes


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with one sign flip and one Hadamard transform per row of `signs`."""
    n_axes = len(vectors)
    for flips in signs:
        vectors = vectors * (flips * n_axes**-0.5)
        for level in range(n_axes.bit_length() - 1):
            halves = vectors.reshape(2**level, 2, -1)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
            vectors = halves.reshape(n_axes, -1)
    return vectors


def _closest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `k` nearest signed axes, best first, and their coordinate magnitudes."""
    magnitudes = np.abs(rotated, order="C")
    row_indices = np.arange(len(rotated))
    vertices, scores = [], []
    for _ in range(k):
        axis = magnitudes.argmax(axis=1)
        vertices.append(2 * axis + (rotated[row_indices, axis] < 0))
        scores.append(magnitudes[row_indices, axis])
        magnitudes[row_indices, axis] = -1
    return np.column_stack(vertices), np.column_stack(scores)
