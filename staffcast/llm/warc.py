"""Read and write web archives (WARC 1.1, ISO 28500) with Spark's built-in readers and writers.

Works with any storage that Spark supports, and writes are committed like any other table write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.warc_boundaries import (
    BLANK_LINE,
    SEPARATOR,
    header_field,
    read_fragments,
    verify_boundaries,
)
from staffcast.operators.joins import Lookup, lookup_join

# The base-32 alphabet of Spark's `conv`, and the standard RFC 4648 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "page_id": "Page-ID",
    "stated_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}


class CorruptArchiveError(ValueError):
    """Raised when a WARC file contains a truncated or malformed record."""


def base32_sha1(payload: Column | str) -> Column:
    """Return the base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: str = "none",
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per row to a new `output_dir`. Each part file is a complete archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id
    becomes a response, and the rest become revisits that refer to it. Ids are stored in `Page-ID`.

    Payloads may be text or binary, and null is written as empty. A null URL becomes `about:blank`,
    and line breaks in URLs are percent-encoded. A null id sorts lowest and omits `Page-ID`.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces an
    empty file. `compression="gzip"` saves space but is not splittable, so one task reads each file.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).alias("id"),
        _escape_newlines(
            F.coalesce(F.col(url_column).cast("string"), F.lit("about:blank"))
        ).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("sha256"),
    ).withColumn(
        "record_id", _uuid_urn(F.sha2(F.to_json(F.struct("id", "uri", "sha256")), 256))
    )
    originals = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.expr("max(struct(id, record_id, uri)) AS last"), F.expr("count(*) AS n"))
        .filter("n > 1")
        .selectExpr(
            "sha256", "last.record_id AS original_id", "last.uri AS original_uri"
        )
    )
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    records = lookup_join(rows, originals, ["sha256"]).select(
        _format_record(f"{timestamp:%FT%T}Z")
    )
    records.write.text(output_dir, compression=compression, lineSep=BLANK_LINE)


def read_warc(
    spark: SparkSession, paths: str | Sequence[str], strict: bool = True
) -> DataFrame:
    """Read one row per record: `file`, the raw `header`, its main fields as columns, and `payload`.

    The payload is the HTTP body for HTTP records and the whole content block otherwise. Records
    nested in a payload remain part of it. A truncated or corrupt file raises `CorruptArchiveError`;
    with `strict=False`, the records before the corruption are returned instead. Empty files produce
    no rows.
    """
    fragments = read_fragments(spark, paths)
    boundaries = verify_boundaries(fragments)
    # Nearly every fragment is already a complete record, so only the rest need to be shuffled.
    irregular_boundaries = boundaries.filter("status != 'record' OR successor != end")
    irregular_keys = Lookup.of(
        irregular_boundaries.select("file", "digest").distinct(), ["file", "digest"]
    )
    if not irregular_keys.n_rows:
        return _parse_records(fragments)

    if strict and (
        corrupt := irregular_boundaries.filter("status = 'broken'")
        .orderBy("file")
        .first()
    ):
        raise CorruptArchiveError(
            f"{corrupt.file} has no whole record at byte {corrupt.offset}"
        )
    complete = irregular_keys.join(fragments, "left_anti").select("file", "fragment")
    partial, partial_boundaries = (
        irregular_keys.join(df, "left_semi") for df in (fragments, boundaries)
    )
    return _parse_records(
        complete.unionByName(_reassemble_records(partial, partial_boundaries))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original_<column>` with the value from the record that each revisit refers to.

    It is null for other records and where the original is missing. `records` is read three times.
    """
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    originals = (
        lookup_join(records, referenced_ids, ["record_id"], "left_semi")
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("refers_to"),
            F.lit("revisit").alias("record_type"),
            *(F.col(column).alias(f"original_{column}") for column in columns),
        )
    )
    return lookup_join(records, originals, ["refers_to", "record_type"])


def _format_record(date: str) -> Column:
    """Format a WARC record without its trailing blank line, which the writer adds."""
    is_revisit = F.expr("coalesce(original_id != record_id, false)")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1("payload")),
            "WARC-Profile": F.when(is_revisit, profile),
            "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_uri")),
            "Page-ID": _escape_newlines(F.col("id").cast("string")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _escape_newlines(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _uuid_urn(digest: Column) -> Column:
    """Derive a version 8 UUID URN from a hex digest, so task retries write the same record ids."""
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _reassemble_records(fragments: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Reassemble records that were split on separators inside their payloads."""
    # Bin the range join by 64 KB region to avoid a Cartesian product within each file.
    spans = boundaries.filter("status = 'record'").selectExpr(
        "file",
        "offset AS record_start",
        "successor AS record_end",
        "explode(sequence(offset >> 16, (successor - 1) >> 16)) AS region",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", "fragment")))[
        "fragment"
    ]
    return (
        boundaries.withColumn("region", F.shiftright("offset", 16))
        .join(spans, ["file", "region"])
        .filter("offset >= record_start AND offset < record_end")
        .join(fragments.dropDuplicates(["file", "digest"]), ["file", "digest"])
        .groupBy("file", "record_start")
        .agg(F.array_join(sorted_fragments, SEPARATOR).alias("fragment"))
        .drop("record_start")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_body(
        column: str, header: Column, n_bytes: Column | None = None
    ) -> Column:
        start = F.octet_length(header) + len(BLANK_LINE) + 1
        return F.substr(F.col(column).cast("binary"), start, n_bytes)

    content_length = header_field("header", "Content-Length").try_cast("int")
    is_http = F.lower("content_type").startswith("application/http")
    http_body = extract_body(
        "block", F.substring_index(F.col("block").cast("string"), BLANK_LINE, 1)
    )
    return (
        records.withColumn("header", F.substring_index("fragment", BLANK_LINE, 1))
        .withColumns(
            {
                column: header_field("header", name)
                for column, name in _HEADER_FIELDS.items()
            }
        )
        .withColumn("block", extract_body("fragment", F.col("header"), content_length))
        .withColumn("payload", F.when(is_http, http_body).otherwise(F.col("block")))
        .select("file", *_HEADER_FIELDS, "header", "payload")
    )
