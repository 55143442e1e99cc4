"""Tests for input readers, CSV files, the keyed table and the shared scratch directory."""

from __future__ import annotations

import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staffcast import jobs
from staffcast.cli import main
from staffcast.plans.intake.requests import REQUEST_LABELS_SQL
from staffcast.sources.keyed_table import KeyedTable
from staffcast.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_scratch_dir,
)
from staffcast.sources.tables import (
    SCHEMAS,
    literal_table,
    read_sql,
    read_table,
    table_path,
)
from tests.support import assert_same_rows, override_spark_conf, collect_sorted_rows


def test_jobs_load_from_sql_query(spark, awkward):
    labels = jobs.request_labels(spark, awkward.path, sql=REQUEST_LABELS_SQL)
    assert_same_rows(labels, awkward.table("request_labels"))

    query = "WITH raw AS (SELECT * FROM provider_productivity) SELECT * FROM raw WHERE gender = 'F'"
    expected = awkward.table(
        "clean_productivity", "SELECT * FROM {} WHERE gender = 'F'"
    )
    assert_same_rows(jobs.clean_productivity(spark, awkward.path, sql=query), expected)


@pytest.fixture
def named_tables(spark, awkward):
    """Register the `awkward` tables as temp views.

    The productivity view is renamed, with `post_pd` cast to string and `loaded_at` dropped.
    """
    tables = {name: read_table(spark, awkward.path, name) for name in SCHEMAS}
    productivity = tables.pop("provider_productivity").drop("loaded_at")
    tables["monthly_work"] = productivity.withColumn(
        "POST_PD", F.col("post_pd").cast("string")
    )
    for name, df in tables.items():
        df.createTempView(name)
    yield {
        "provider_productivity": "monthly_work",
        "hiring_requests": "TABLE hiring_requests",
    }
    for name in tables:
        spark.catalog.dropTempView(name)


def test_builds_panel_from_named_tables(spark, awkward, named_tables):
    assert_same_rows(
        jobs.build_panel(spark, named_tables), awkward.table("build_panel")
    )


def test_cli_reads_named_tables(spark, awkward, named_tables, tmp_path):
    args = ["run", "month_calendar", "--output", str(tmp_path)]
    assert main([*args, "--tables", *map("=".join, named_tables.items())]) == 0
    result = spark.read.parquet(f"{tmp_path}/results/month_calendar")
    assert_same_rows(result, awkward.table("month_calendar"))


def test_read_sql_does_not_leak_temp_views(spark, awkward):
    query = "SELECT DISTINCT '{}' || list_name FROM department_lists WHERE list_name = :name;"
    assert collect_sorted_rows(
        read_sql(spark, awkward.path, query, {"name": "extra"})
    ) == [("{}extra",)]
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("month", ["2018-01", "", 201801.5])
def test_non_integer_month_fails_job(spark, awkward, tmp_path, month, ansi):
    source = read_table(spark, awkward.path, "provider_productivity")
    source = source.withColumn("post_pd", F.lit(month))
    source.write.parquet(table_path(str(tmp_path), "provider_productivity"))
    expect_error = pytest.raises(Exception, match=f"post_pd must be int, not '{month}'")
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}), expect_error:
        jobs.clean_productivity(spark, str(tmp_path)).collect()


def test_extra_source_columns_pass_through_with_lowercase_names(spark, small, tmp_path):
    source = read_table(spark, small.path, "provider_productivity")
    uppercase_df = source.toDF(*map(str.upper, source.columns)).withColumn(
        "Site Name", F.lit("north")
    )
    uppercase_df.write.parquet(table_path(str(tmp_path), "provider_productivity"))
    expected = small.table(
        "clean_productivity", """SELECT *, 'north' AS "site name" FROM {}"""
    )
    assert_same_rows(jobs.clean_productivity(spark, str(tmp_path)), expected)


def test_error_names_missing_source_column(spark, small, tmp_path):
    source = read_table(spark, small.path, "provider_productivity").drop("wrvus")
    source.write.parquet(table_path(str(tmp_path), "provider_productivity"))
    with pytest.raises(ValueError, match="wrvus"):
        jobs.clean_productivity(spark, str(tmp_path))


def test_upserts_replace_whole_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ("key",), most_folders=2
    )
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    expected = {}
    for changes in ({1: 1, 2: 2}, {2: None}, {3: 3}, {3: 3}, {1: 5}, {}):
        table.upsert(literal_table(spark, changes.items(), table.schema))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ("id",), most_folders=3
    )
    table.upsert(spark.range(9000).withColumn("value", F.lit(0)))
    for step in range(1, 7):
        table.upsert(literal_table(spark, [(step % 4, step)], table.schema))
    assert len(list(tmp_path.glob("*-snapshot"))) == 1 and table.read().count() == 9000
    assert collect_sorted_rows(table.read().filter("value > 0")) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 3),
    ]


def test_precedence_columns_override_upsert_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, age int", ("key",), precedence=("age",)
    )
    for row in ((1, 5), (1, 3)):
        table.upsert(literal_table(spark, [row], table.schema))
    assert collect_sorted_rows(table.read()) == [(1, 5)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ("id",))
    table.upsert(spark.range(2).withColumn("value", F.lit(0)))
    failing_expr = F.when(
        F.col("id") == 7, F.raise_error("stopped on purpose")
    ).otherwise(1)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(spark.range(8).withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]

    table.upsert(spark.range(1).withColumn("value", F.lit(2)))
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 0)]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "purpose").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
