"""Tests for exact deduplication and its extendible hash index."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from staffcast.definitions import build_sql_query
from staffcast.llm import queries
from staffcast.llm.exact_dedup import ExactDedup
from staffcast.llm.hash_index import ExtendibleHash, build_directory
from tests.llm.support import collect_multiset, read_sample_rows, make_documents_df

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "a b"),
    (5, "ab "),
    (6, "ab"),
    (7, "AB"),
    (8, "a b"),
    (9, "😀 x"),
    (10, "😀x  "),
    (11, "twice"),
    (11, "twice"),
    (11, "other"),
    (None, "twice"),
    (None, "no id"),
    (12, "long " * 400_000),
    (13, "long" * 400_000),
]


def reference_dedup(documents: pa.Table) -> Counter:
    connection = duckdb.connect()
    connection.register("documents", documents)
    return Counter(connection.sql(build_sql_query("exact_dedup")).fetchall())


def test_sample_documents_match_reference_sql(spark, medium):
    expected = reference_dedup(
        pa.Table.from_pylist(read_sample_rows(medium, "documents"))
    )
    assert collect_multiset(queries.exact_dedup(spark, medium.path)) == expected


def test_handles_edge_case_rows(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    actual = collect_multiset(ExactDedup().groups(documents_df))
    assert actual == reference_dedup(documents_df.select("doc_id", "text").toArrow())
    assert (1, 3, 3, False, hashlib.sha256().hexdigest()) in actual

    deduplicated_df = ExactDedup().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id")) == Counter(
        zip([3, 4, 7, 8, 10, 11, 11, None, 12])
    )


@pytest.mark.parametrize("key_bits", [0, 3, 60])
def test_resolves_hash_collisions_by_content_on_skewed_input(spark, tmp_path, key_bits):
    rows = [
        (i, "hot" + " " * (i % 4) if i % 3 == 0 else f"text {i % 170}")
        for i in range(900)
    ]
    documents_df = make_documents_df(spark, rows)
    index_dir = str(tmp_path / "index")
    result_df = ExactDedup(ExtendibleHash(8000, key_bits)).groups(
        documents_df, index_dir
    )
    assert collect_multiset(result_df) == reference_dedup(
        documents_df.select("doc_id", "text").toArrow()
    )
    page_counts_df = spark.read.parquet(f"{index_dir}/buckets").groupBy("page").count()
    assert max(row["count"] for row in page_counts_df.collect()) < 80


def test_only_overflowing_buckets_split_and_double_the_directory():
    bucket_sizes = np.array([1, 1, 1, 1, 6, 3, 9, 45])
    assert build_directory(100 * bucket_sizes, bucket_sizes, 10).to_pydict() == {
        "slot": [0, 1, 2, 3, 4, 5, 6, 7],
        "local_depth": [1, 1, 1, 1, 2, 2, 3, 3],
        "first_page": [0, 0, 0, 0, 1, 1, 2, 3],
        "n_pages": [1, 1, 1, 1, 1, 1, 1, 5],
    }
    assert len(build_directory(bucket_sizes, bucket_sizes, 100)) == 1


def test_empty_input_returns_no_groups(spark):
    assert ExactDedup().groups(make_documents_df(spark, [])).collect() == []
