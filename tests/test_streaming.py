"""Test that streaming jobs match batch results despite out-of-order input and crashes."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffcast import jobs
from staffcast.operators.joins import Lookup
from staffcast.plans.classifier.evaluation import SLOT_UTILISATION
from staffcast.sources.tables import literal_table, read_table, table_path
from staffcast.streaming.feeds import Feed, await_termination
from tests.support import assert_same_rows, auc


def run_with_crash_and_restart(spark, dataset, job: str, table: str, work_dir: Path):
    """Stream shuffled rows in two runs, simulating a crash just before the first run's last commit."""
    rows = pq.read_table(table_path(dataset.path, table))
    parts = np.array_split(np.random.default_rng(0).permutation(len(rows)), 4)
    (work_dir / "feed").mkdir()

    def write_parts_and_run(*part_ids: int):
        for part_id in part_ids:
            pq.write_table(
                rows.take(parts[part_id]), work_dir / "feed" / f"{part_id}.parquet"
            )
        feed = Feed(str(work_dir / "feed"), files_per_batch=1)
        return getattr(jobs, job)(
            spark, dataset.path, output_dir=str(work_dir), feed=feed
        )

    write_parts_and_run(0, 1)
    last_commits = [
        *work_dir.glob("progress/*/commits/1"),
        *work_dir.glob("progress/*/commits/.1.crc"),
    ]
    assert last_commits
    for commit in last_commits:
        commit.unlink()
    return write_parts_and_run(2, 3)


def test_rows_are_appended_or_quarantined_exactly_once(spark, awkward, tmp_path):
    job = "stream_clean_productivity"
    valid_df = run_with_crash_and_restart(
        spark, awkward, job, "provider_productivity", tmp_path
    )
    assert_same_rows(valid_df, awkward.table(job))
    assert (tmp_path / "productivity" / "post_pd=201801").is_dir()
    rejected_sql = "SELECT * FROM provider_productivity WHERE dept_name IS NULL OR dept_name = 'Bad months'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        awkward.table(job, rejected_sql),
    )


def test_stream_scoring_meets_baseline_auc_on_later_months(spark, medium):
    holdout = medium.frame(
        "training_table", "SELECT * FROM {} WHERE matched AND post_pd >= 201901"
    )
    labels = holdout[["dept", "post_pd", "target"]].drop_duplicates()
    scores = jobs.stream_scoring(spark, medium.path).toPandas().merge(labels)
    assert len(scores) == len(holdout)
    baseline = auc(holdout[SLOT_UTILISATION], holdout["target"])
    assert auc(scores["probability"], scores["target"]) >= baseline - 0.03


def test_backfill_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        labels = jobs.stream_request_labels(
            spark, awkward.path, output_dir=str(tmp_path)
        )
        assert_same_rows(labels, awkward.table("stream_request_labels"))
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]"))) == 3
    state_suffixes = {path.suffix for path in tmp_path.glob("progress/*/state/*/*/*")}
    assert ".changelog" in state_suffixes and ".delta" not in state_suffixes


def test_extra_source_columns_pass_through_stream(spark, awkward):
    productivity = read_table(spark, awkward.path, "provider_productivity")
    productivity = productivity.withColumn("Site", F.lit("north"))
    result = jobs.stream_clean_productivity(
        spark, {"provider_productivity": productivity}
    )
    query = "SELECT *, 'north' AS site FROM {}"
    assert_same_rows(result, awkward.table("stream_clean_productivity", query))


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_stream_join_with_large_lookup_spreads_hot_key_across_partitions(
    spark, tmp_path
):
    spark.range(0, 800, 1, 8).selectExpr("id DIV 790 AS key").write.parquet(
        f"{tmp_path}/feed"
    )
    stream = spark.readStream.schema("key long").parquet(f"{tmp_path}/feed")
    shares = literal_table(spark, [(0, 0.99), (1, 0.01)], "key long, share double")
    joined = Lookup.of(shares, ["key"]).join(stream, share="share")
    with_partition_id = joined.withColumn("task", F.spark_partition_id())
    writer = with_partition_id.writeStream.trigger(availableNow=True)
    await_termination(
        writer.start(f"{tmp_path}/joined", checkpointLocation=f"{tmp_path}/progress")
    )
    rows = spark.read.parquet(f"{tmp_path}/joined").toPandas()
    assert rows["share"].value_counts().to_dict() == {0.99: 790, 0.01: 10}
    assert rows["task"].value_counts().max() < 500
