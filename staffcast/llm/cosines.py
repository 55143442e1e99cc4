"""Task-local verification of candidate vector pairs by exact cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from staffcast.llm.components import UnionFind

LINKS_SCHEMA = "node bigint, other bigint, n_links bigint"
"""A node, a node in the same component, and the number of vectors the former matches directly."""


class CosineMatcher:
    """Compares rows with `node`, `copies` and `vector`. Matching pairs are counted, not stored."""

    def __init__(self, batch: pa.RecordBatch, min_cosine: float):
        self.nodes = np.asarray(batch["node"])
        self.copies = np.asarray(batch["copies"])
        self.vectors = to_scaled_matrix(batch["vector"])
        self.min_cosine = min_cosine
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.forest = UnionFind(len(batch))
        self.counts = np.zeros(len(batch), np.int64)

    def check_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        dot_products = np.einsum("ij,ij->i", self.vectors[left], self.vectors[right])
        is_match = (
            dot_products / (self.norms[left] * self.norms[right]) >= self.min_cosine
        )
        self._add(left[is_match], right[is_match])

    def check_block(self, left: np.ndarray, right: np.ndarray) -> None:
        """Compare each row in `left` with every row in `right` that has a higher index."""
        dot_products = self.vectors[left] @ self.vectors[right].T
        is_match = (
            dot_products / np.outer(self.norms[left], self.norms[right])
            >= self.min_cosine
        )
        left_indices, right_indices = np.nonzero(is_match & (left[:, None] < right))
        self._add(left[left_indices], right[right_indices])

    def found(self) -> pa.RecordBatch:
        roots = self.nodes[self.forest.roots]
        links = pa.record_batch(
            {"node": self.nodes, "other": roots, "n_links": self.counts}
        )
        return links.filter(self.counts > 0)

    def _add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.counts, left, self.copies[right])
        np.add.at(self.counts, right, self.copies[left])
        self.forest.merge(left, right)


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return zero-padded rows of doubles, scaled by powers of two so squaring cannot overflow."""
    lengths = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.asarray(vectors.flatten())
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
