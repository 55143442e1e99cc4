"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from staffcast.llm import queries
from staffcast.llm.simhash import Pigeonring, SimHashDedup, find_near_duplicate_edges
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    collect_multiset,
    reference_components,
    read_sample_rows,
    make_documents_df,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))


def reference_groups(fingerprints: list[int], max_distance: int = 3) -> list[set[int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(len(fingerprints), edges)


def test_sample_documents_match_pairwise_reference(spark, medium):
    rows = read_sample_rows(medium, "documents")
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    expected = Counter(
        (row["doc_id"], f"{fingerprint:016x}", min(rows[i]["doc_id"] for i in group))
        for row, fingerprint, group in zip(
            rows, fingerprints, reference_groups(fingerprints)
        )
    )
    assert collect_multiset(queries.simhash_near_dedup(spark, medium.path)) == expected


@pytest.mark.parametrize(
    "ring", [Pigeonring(), Pigeonring(key_chain=7), Pigeonring(0), Pigeonring(5, 16, 6)]
)
def test_every_bit_flip_distribution_has_viable_chain(ring):
    tables = list(ring.tables())
    width = 64 // ring.n_segments
    for segments in combinations_with_replacement(
        range(ring.n_segments), ring.max_distance
    ):
        flip_counts = Counter(segments).items()
        difference = sum(
            (2 ** min(n, width) - 1) << segment * width for segment, n in flip_counts
        )
        starts = np.array([start for start, mask in tables if not difference & mask])
        assert len(ring.viable(np.full(len(starts), difference, np.uint64), starts))


def test_prunes_pair_when_chain_prefix_exceeds_distance_threshold():
    differences = np.array([0b11 << 16, 0b11 << 48], np.uint64)
    assert Pigeonring().viable(differences, np.zeros(2)).tolist() == [1]


def test_skewed_buckets_preserve_connected_components(spark, either_size):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64) - 2**63
    flips = [rng.sample(range(0, 63, 2), rng.randint(2, 7)) for _ in range(400)]
    nodes = sorted({base_fingerprint ^ sum(1 << bit for bit in bits) for bits in flips})
    nodes_df = literal_table(spark, zip(nodes), "node bigint")
    edges = find_near_duplicate_edges(nodes_df, chunk_rows=16).collect()
    actual = reference_components(
        len(nodes), [(nodes.index(a), nodes.index(b)) for a, b in edges]
    )
    assert actual == reference_groups(nodes)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i % 997}" for i in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one\x0b"),
        (6, "Two  WORDS"),
        (7, "Élan vital élan"),
        (8, "élan vital élan"),
        (9, long_text),
        (10, long_text + " tail"),
        (11, "said twice over"),
        (11, "said twice over"),
        (11, "same id, another text"),
        (None, "said twice over"),
        (None, "no id at all"),
        (12, "no break"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    representatives = [
        min((rows[i] for i in group), key=lambda row: (row[0] is None, row[0]))
        for group in reference_groups(fingerprints)
    ]
    documents_df = make_documents_df(spark, rows)
    groups = SimHashDedup().groups(documents_df).collect()
    actual = Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    )
    assert actual == Counter(
        (r[0], f, g[0]) for r, f, g in zip(rows, fingerprints, representatives)
    )

    deduped_df = SimHashDedup().deduplicate(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        set(representatives)
    )


def test_handles_empty_table(spark):
    assert SimHashDedup().groups(make_documents_df(spark, [])).collect() == []
