"""Near-duplicate text detection using SimHash and the pigeonring principle.

The 64 bits of a fingerprint form a ring of m segments. If two fingerprints differ in at most d
bits, then some segment starts a chain whose first l segments differ in at most l * d / m bits, for
every l (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
The first segments of the chain determine the bucket key, the rest prune candidate pairs, and the
remaining pairs are verified by their full Hamming distance. There are no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.llm.components import EDGES_PER_TASK, UnionFind, add_component_leaders
from staffcast.llm.corpus import document_key, select_documents_by_key
from staffcast.llm.salting import salted_lookup_join
from staffcast.llm.texts import map_texts
from staffcast.llm.tiles import CHUNK_ROWS, Pairs, compare_in_tiles, replicate_to_tiles
from staffcast.sources.scratch import checkpoint

HASH_SEED = 42

# Match about 256 KB at a time, ending on a word boundary, to bound memory use on long texts.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class Pigeonring:
    """Similarity search for fingerprints within a Hamming distance of `max_distance`.

    `key_chain` is the number of chain segments used to derive the bucket key. The defaults give 24
    keys of 32 bits, which keeps buckets small up to tens of billions of texts; `key_chain=7` gives
    56 keys of 40 bits.
    """

    max_distance: int = 3
    n_segments: int = 8
    key_chain: int = 5

    def __post_init__(self):
        if 64 % self.n_segments or not 0 <= self.max_distance < self.n_segments:
            raise ValueError(
                "n_segments must divide 64 and be greater than max_distance"
            )
        if not 1 <= self.key_chain <= self.n_segments:
            raise ValueError("key_chain must lie between 1 and n_segments")

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed over a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def tables(self) -> Iterator[tuple[int, int]]:
        """Yield (start segment, key mask) for each mismatch pattern allowed in a chain's prefix.

        The mask excludes the segments that are allowed to differ.
        """
        chain = range(self.key_chain)
        width = 64 // self.n_segments
        for mismatches in combinations(chain, self.budget(self.key_chain)):
            if all(
                count <= self.budget(pos + 1) for count, pos in enumerate(mismatches, 1)
            ):
                for start in range(self.n_segments):
                    key_segments = (
                        (start + pos) % self.n_segments
                        for pos in set(chain) - set(mismatches)
                    )
                    mask = sum(
                        (2**width - 1) << (segment * width) for segment in key_segments
                    )
                    yield start, int(np.uint64(mask).view(np.int64))

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs whose chain from `starts` meets every prefix budget."""
        width = 64 // self.n_segments
        shift = starts.astype(np.uint64) * width
        rotated = (differences >> shift) | (differences << (64 - shift) % 64)
        candidates = np.arange(len(rotated))
        for length in range(self.n_segments - 1, 0, -1):
            distances = np.bitwise_count(
                rotated[candidates] & np.uint64(2 ** (length * width) - 1)
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates

    def link(self, rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        """Return a spanning forest of the pairs that pass the chain filter and Hamming check."""
        nodes = np.asarray(rows["node"])
        starts = np.asarray(rows["start"])
        forest = UnionFind(len(rows))
        for left, right in pairs:
            differences = (nodes[left] ^ nodes[right]).view(np.uint64)
            candidates = self.viable(differences, starts[left])
            matches = candidates[
                np.bitwise_count(differences[candidates]) <= self.max_distance
            ]
            forest.merge(left[matches], right[matches])
        roots = nodes[forest.roots]
        return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text, as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null and blank texts return 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return map_texts(fingerprint_batch, text, "bigint")


def find_near_duplicate_edges(
    nodes: DataFrame, ring: Pigeonring = Pigeonring(), chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return near-duplicate edges (node, other) between the distinct fingerprints in `node`.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    tables = [
        F.struct(F.lit(start).cast("tinyint").alias("start"), F.lit(mask).alias("mask"))
        for start, mask in ring.tables()
    ]
    entries = nodes.select("node", F.inline(F.array(*tables))).selectExpr(
        "node", "start", "xxhash64(mask, node & mask) AS key"
    )
    bucket_keys = ["key", "start"]
    tiled = replicate_to_tiles(entries, bucket_keys, chunk_rows)
    return compare_in_tiles(tiled, bucket_keys, ring.link, "node bigint, other bigint")


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents into connected components of near-duplicate fingerprints.

    Null and blank texts have fingerprint 0 and are matched like any other. Each row is grouped by
    its own text, even if its id is duplicated or null; null ids sort last. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.

    `chunk_rows` and `task_edges` bound per-task memory and do not affect the result.
    """

    shingle_words: int = 3
    ring: Pigeonring = Pigeonring()
    id_column: str = "doc_id"
    text_column: str = "text"
    chunk_rows: int = CHUNK_ROWS
    task_edges: int = EDGES_PER_TASK

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, `fingerprint` and `component_id` (the smallest id in its group)."""
        return self._with_leaders(documents).select(
            F.col("identity.id").alias(self.id_column),
            F.col("node").alias("fingerprint"),
            F.col("leader.id").alias("component_id"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest id, with all its columns."""
        leader_keys = (
            self._with_leaders(documents).filter("identity = leader").select("identity")
        )
        return select_documents_by_key(
            documents, leader_keys, self.id_column, self.text_column
        )

    def _with_leaders(self, documents: DataFrame) -> DataFrame:
        fingerprint = simhash(self.text_column, self.shingle_words).alias("node")
        rows = checkpoint(
            documents.select(
                document_key(self.id_column, self.text_column), fingerprint
            )
        )
        nodes = checkpoint(rows.groupBy("node").agg(F.min("identity").alias("first")))
        edges = find_near_duplicate_edges(nodes, self.ring, self.chunk_rows)
        return salted_lookup_join(
            rows, add_component_leaders(nodes, edges, self.task_edges), "node"
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")
