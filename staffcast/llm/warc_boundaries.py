"""Parallel detection and verification of record boundaries in WARC files.

A task that starts mid-file can only search for the version line that begins a record, but payloads
may contain such lines too. Each match is therefore only a *candidate*, whose Content-Length points
to a successor. The real records are the candidates reachable from the start of the file, and
pointer jumping finds this chain in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.sources.scratch import checkpoint, checkpoint_and_count

MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"

SEPARATOR = "\n" + MAGIC
"""Cannot occur inside a header or overlap itself, so every task finds the same matches."""


def read_fragments(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each raw `fragment` between separators, with its `file`, `split` and `digest`.

    Spark's text reader splits large files across tasks, decompresses gzip and preserves raw bytes.
    """
    return spark.read.text(paths, lineSep=SEPARATOR).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS fragment",
        "unhex(sha2(value, 256)) AS digest",
    )


def header_field(header: Column | str, name: str) -> Column:
    """Return the value of the first header field called `name`, or null if missing or empty."""
    value = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def verify_boundaries(fragments: DataFrame) -> DataFrame:
    """Return each candidate's `file`, `offset`, `end`, `successor`, `digest` and `status`.

    The status is `record`, `broken` (reachable but with no valid successor) or `unreachable`
    (inside a payload or after a broken record). Offsets in gzip files refer to the decompressed
    bytes. The result is checkpointed.
    """
    candidates = checkpoint(_find_candidate_records(fragments))
    targets = candidates.selectExpr("file", "offset AS successor", "run AS to_run")
    run_edges = checkpoint(
        candidates.filter("ends_run")
        .join(targets, ["file", "successor"], "left")
        .selectExpr(
            "file",
            "run",
            "to_run",
            "successor AS to_offset",
            "if(to_run IS NOT NULL OR successor = file_end, NULL, offset) AS broken_at",
        )
    )
    reachable = _find_reachable_runs(run_edges).join(
        run_edges.select("file", "run", "broken_at"), ["file", "run"]
    )
    status = """CASE WHEN offset = broken_at THEN 'broken' WHEN offset >= entry THEN 'record'
        ELSE 'unreachable' END AS status"""
    return checkpoint(
        candidates.join(reachable, ["file", "run"], "left").selectExpr(
            "file", "offset", "end", "successor", "digest", status
        )
    )


def _find_candidate_records(fragments: DataFrame) -> DataFrame:
    """Compute each candidate's offset, successor and *run* (identified by its first offset).

    A run is a sequence of candidates in one split, each pointing to the one directly after it. The
    chain can only leave a run from its last candidate, so there is one pointer to follow per run.
    """
    # The separator may have consumed the header's final line feed.
    header = F.substring_index(F.concat("fragment", F.lit("\n")), BLANK_LINE, 1)
    is_header = F.col("header").rlike(r"^(WARC/1\.)?\d+\r\n") & F.expr(
        "header_bytes < n_bytes"
    )
    content_length = F.regexp_extract(
        header_field("header", "Content-Length"), r"^\d{1,18}$", 0
    )
    record_bytes = (
        F.col("header_bytes") + content_length.try_cast("bigint") + 2 * len(BLANK_LINE)
    )
    fragment_sizes = checkpoint(
        fragments.withColumns(
            {"number": F.monotonically_increasing_id(), "header": header}
        )
        .withColumn("n_bytes", F.octet_length("fragment"))
        .withColumn("header_bytes", F.octet_length("header"))
        .withColumn("record_bytes", F.when(is_header, record_bytes))
        .select("file", "split", "number", "digest", "n_bytes", "record_bytes")
    )

    stride = F.col("n_bytes") + len(SEPARATOR)
    file_window = Window.partitionBy("file")
    splits = (
        fragment_sizes.groupBy("file", "split")
        .agg(F.sum(stride).alias("size"))
        .withColumn(
            "base", F.sum("size").over(file_window.orderBy("split")) - F.col("size")
        )
        .withColumn("file_end", F.sum("size").over(file_window) - len(SEPARATOR))
    )

    split_window = Window.partitionBy("file", "split").orderBy("number")
    preceding = split_window.rowsBetween(Window.unboundedPreceding, -1)
    breaks_run = F.expr("NOT successor <=> end")
    run_starts = F.max(F.when(breaks_run, F.col("end"))).over(preceding), F.first(
        "offset"
    ).over(split_window)
    return (
        fragment_sizes.join(splits, ["file", "split"])
        .withColumn("start", F.col("base") + F.sum(stride).over(split_window) - stride)
        .withColumn("offset", F.expr(f"greatest(start - {len(MAGIC)}, 0)"))
        .withColumn("end", F.expr("least(start + n_bytes + 1, file_end)"))
        .withColumn("successor", F.expr("start + record_bytes"))
        .withColumn("run", F.coalesce(*run_starts))
        .withColumn(
            "ends_run", breaks_run | F.lead("number").over(split_window).isNull()
        )
        .select(
            "file",
            "file_end",
            "offset",
            "end",
            "successor",
            "digest",
            "run",
            "ends_run",
        )
    )


def _find_reachable_runs(run_edges: DataFrame) -> DataFrame:
    """Return (file, run, entry) for each reachable run; `entry` is its first reachable offset.

    After k pointer-jumping iterations, the first 2^k runs of each chain are known and every pointer
    spans 2^k runs.
    """
    reachable = run_edges.filter("run = 0").selectExpr("file", "run", "run AS entry")
    pointers = run_edges.filter("to_run IS NOT NULL").select(
        "file", "run", "to_run", "to_offset"
    )
    n_pointers = pointers.count()
    while n_pointers:
        next_runs = reachable.join(pointers, ["file", "run"]).select(
            "file", "to_run", "to_offset"
        )
        reachable = checkpoint(reachable.union(next_runs))
        first_hops = pointers.selectExpr("file", "run AS origin", "to_run AS run")
        two_hops = first_hops.join(pointers, ["file", "run"])
        pointers, n_pointers = checkpoint_and_count(
            two_hops.selectExpr("file", "origin AS run", "to_run", "to_offset")
        )
    return reachable
