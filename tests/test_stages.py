"""Tests for running and resuming pipeline stages, job output files and the CLI."""

from __future__ import annotations

import logging
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from staffcast import jobs
from staffcast.cli import main
from staffcast.study import Study
from tests.support import assert_same_rows


def read_with_pandas(directory: Path) -> pd.DataFrame:
    options = {
        "keep_default_na": False,
        "na_values": [""],
        "float_precision": "round_trip",
    }
    parts = [pd.read_csv(path, **options) for path in directory.glob("*.csv.gz")]
    return pd.concat([part for part in parts if len(part)]).fillna({"dept": ""})


def test_wide_export_matches_returned_series(spark, awkward, tmp_path, caplog):
    study = Study(windows=(2, 4), excluded_departments=("Hot",))
    with caplog.at_level(logging.INFO, "staffcast"):
        series = jobs.engineer_features(
            spark, awkward.path, study, output_dir=str(tmp_path)
        )
    series = series.toPandas().set_index(["feature", "dept", "post_pd"]).sort_index()
    wide = (
        read_with_pandas(tmp_path / "features")
        .set_index(["dept", "post_pd"])
        .sort_index()
    )

    assert "Hot" not in wide.index and wide.shape[1] == 4 + 73 * 8
    for base_feature in series.index.levels[0]:
        for column in series.columns[4:]:
            name = base_feature if column == "value" else f"{base_feature}_{column}"
            np.testing.assert_array_equal(wide[name], series.loc[base_feature, column])
    missing_sql = "SELECT count(gap), count(*) - count(value) FROM {} WHERE feature = 'post_pd_count'"
    before, after = awkward.frame("filled_panel", missing_sql).iloc[0]
    assert f"missing in {before} months, and in {after} after" in caplog.text


def test_rejected_cache_lines_are_quarantined_verbatim(spark, awkward, tmp_path):
    jobs.registry_cache_import(spark, awkward.path, output_dir=str(tmp_path))
    rejected_sql = """SELECT file_name, line_no, line_text
                  FROM {} NATURAL JOIN registry_cache_lines WHERE NOT accepted"""
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine, awkward.table("registry_cache_import", rejected_sql))


def test_registry_cache_upsert_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        merged = jobs.registry_cache_upsert(
            spark, awkward.path, output_dir=str(tmp_path)
        )
        assert_same_rows(merged, awkward.table("registry_cache_upsert"))


def test_cli_lists_jobs_and_runs_sql(spark, awkward, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)
    assert (
        main(["sql", "SELECT max(dept) FROM department_lists", "--input", awkward.path])
        == 0
    )
    assert "Unheard of" in capsys.readouterr().out
