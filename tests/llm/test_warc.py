"""Tests for WARC I/O against a sequential reader. Forged and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from staffcast.llm import queries
from staffcast.llm.warc import (
    CorruptArchiveError,
    read_warc,
    resolve_revisits,
    write_warc,
)
from staffcast.llm.warc_boundaries import read_fragments, verify_boundaries
from staffcast.sources.scratch import checkpoint
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    collect_multiset,
    read_sample_rows,
    with_conflicting_columns,
)


def make_warc_record(block: bytes, stated: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if stated is None else stated) + block + b"\r\n\r\n"


EDGE_CASE_BLOCKS = [
    b"",
    b"\r\n\r\n",
    bytes(range(256)),
    b"WARC/1.1\r\n",
    b"\nWARC/1.\nWARC/1.WARC/1.0\r\n",
    make_warc_record(b"twin") * 3,
    b"twin",
    b"x\r\n\r\n" + make_warc_record(b"ends with the outer record")[:-4],
    make_warc_record(make_warc_record(b"nested twice")),
    b"\n" + make_warc_record(b"far too long", 10**12),
    b"long " * 60_000,
]


def read_sequentially(archive: bytes) -> list[tuple[int, dict, bytes]]:
    records, offset = [], 0
    while offset < len(archive):
        start = archive.index(b"\r\n\r\n", offset) + 4
        version, *lines = archive[offset : start - 4].decode().split("\r\n")
        fields = {
            name.lower(): value
            for name, value in (line.split(": ", 1) for line in lines)
        }
        end = start + int(fields["content-length"])
        assert version.startswith("WARC/1.") and archive[end : end + 4] == b"\r\n\r\n"
        records.append((offset, fields, archive[start:end]))
        offset = end + 4
    return records


def expected_pages(pages: list[tuple]) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda p: p[0] or -1)
    }
    return Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        for page_id, payload in payloads
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sample_pages_round_trip(spark, medium):
    pages = [tuple(row.values()) for row in read_sample_rows(medium, "pages")]
    assert collect_multiset(
        queries.warc_round_trip(spark, medium.path)
    ) == expected_pages(pages)


def test_edge_case_pages_round_trip(spark, tmp_path, either_size):
    embedded_record = "\r\n\r\n" + make_warc_record(b"forged").decode()
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u\r\nContent-Length: 1", "é😀"),
        (4, "u", embedded_record),
    ]
    pages += [
        (5, "u", embedded_record),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
    ]
    pages += [(i, f"u{i}", "hot") for i in range(10, 40)]
    pages_df = literal_table(spark, pages, "page_id bigint, url string, html string")
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_multiset(
        queries.warc_round_trip(spark, str(tmp_path))
    ) == expected_pages(pages)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_binary_payloads_round_trip_without_deduplicating_small_payloads(
    spark, tmp_path, compression
):
    pages = [
        (i, "http://a.example/", block) for i, block in enumerate(EDGE_CASE_BLOCKS * 2)
    ]
    pages_df = literal_table(
        spark, pages, "page_id bigint, url string, html binary"
    ).repartition(2)
    write_warc(
        pages_df, f"{tmp_path}/warc", min_revisit_bytes=5, compression=compression
    )

    decompress = gzip.decompress if compression == "gzip" else bytes
    archives = [decompress(path.read_bytes()) for path in tmp_path.glob("warc/part-*")]
    type_counts = Counter(
        f["warc-type"] for archive in archives for _, f, _ in read_sequentially(archive)
    )
    assert type_counts == {"response": 14, "revisit": 8}

    records_df = resolve_revisits(
        checkpoint(read_warc(spark, f"{tmp_path}/warc")), "payload"
    )
    result_df = records_df.selectExpr(
        "bigint(page_id)", "target_uri", "nvl(original_payload, payload)"
    )
    assert collect_multiset(result_df) == Counter(pages)


def test_reads_only_reachable_records_across_split_boundaries(
    spark, tmp_path, tiny_splits
):
    archive = b"".join(map(make_warc_record, EDGE_CASE_BLOCKS[:-1] * 2))
    (tmp_path / "a.warc").write_bytes(archive)
    boundaries = (
        verify_boundaries(read_fragments(spark, str(tmp_path)))
        .orderBy("offset")
        .collect()
    )
    offsets = [offset for offset, _, _ in read_sequentially(archive)]
    assert [row.offset for row in boundaries if row.status == "record"] == offsets
    assert {row.status for row in boundaries} == {"record", "unreachable"}
    payloads = Counter(row.payload for row in read_warc(spark, str(tmp_path)).collect())
    assert payloads == Counter(EDGE_CASE_BLOCKS[:-1] * 2)


def test_corrupt_records_raise_in_strict_mode_and_are_skipped_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"first") + make_warc_record(b"second")[:-7]
    )
    (tmp_path / "wrong.warc").write_bytes(
        make_warc_record(b"third")
        + make_warc_record(b"bad", 1)
        + make_warc_record(b"lost")
    )
    (tmp_path / "other.warc").write_bytes(b"no archive")
    with pytest.raises(
        CorruptArchiveError, match=f"cut.warc .* byte {len(make_warc_record(b'first'))}"
    ):
        read_warc(spark, str(tmp_path))
    recovered_df = read_warc(spark, str(tmp_path), strict=False)
    assert sorted(row.payload for row in recovered_df.collect()) == [b"first", b"third"]


def test_handles_empty_table(spark, tmp_path):
    pages_df = literal_table(spark, [], "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []
