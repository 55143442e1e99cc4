"""Tests for splits, variable treatment and classifiers, covering logic and held-out accuracy."""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from staffcast import jobs
from staffcast.models.treatment import Treatment, as_vector, fit_treatment
from staffcast.sources.tables import literal_table, read_table
from staffcast.study import Study
from tests.support import assert_same_rows, auc

KEY_COLUMNS = ["dept", "post_pd", "npi", "target"]
KEY_COLUMNS_SQL = "SELECT dept, post_pd, npi, target FROM {}"


def out_of_fold_codes(
    levels: pd.Series, target: pd.Series, folds: pd.Series
) -> pd.Series:
    def logit(p):
        return np.log(p / (1 - p))

    levels = levels.map(repr)
    codes = pd.Series(0.0, target.index)
    for fold in folds.unique():
        train_target = target[folds != fold]
        counts = train_target.groupby(levels).agg(["sum", "size"])
        shift = logit(
            (counts["sum"] + train_target.mean()) / (counts["size"] + 1)
        ) - logit(train_target.mean())
        codes[folds == fold] = levels.map(shift).fillna(0)
    return codes


def with_split(dataset, scored: pd.DataFrame) -> pd.DataFrame:
    """Return the training table with each department-month's train/test split from `scored`."""
    splits = scored[["dept", "post_pd", "split"]].drop_duplicates()
    return dataset.frame("training_table").merge(splits)


def test_logs_class_counts(spark, awkward, caplog):
    with caplog.at_level(logging.INFO, "staffcast"):
        jobs.training_table(spark, awkward.path)
    class_counts = awkward.frame("training_table")["target"].value_counts()
    assert (
        f"{class_counts[1]} positive and {class_counts[0]} negative rows" in caplog.text
    )


def test_sorted_rows_are_numbered_without_gaps(
    spark, awkward, as_if_large, fixed_partitions
):
    result = jobs.training_rows_sorted(spark, awkward.path)
    query = "SELECT if(matched, post_pd, NULL) AS source_pd, dept, post_pd, npi, target FROM {}"
    assert_same_rows(result.drop("row_no"), awkward.table("training_table", query))
    rows = result.orderBy("row_no").toPandas()
    assert list(rows["row_no"]) == list(range(1, len(rows) + 1))
    assert rows["source_pd"].fillna(0).is_monotonic_increasing


def test_split_groups_by_department_month_and_respects_seed(spark, medium):
    split = jobs.train_test_split(spark, medium.path)
    assert_same_rows(
        split.select(KEY_COLUMNS), medium.table("training_table", KEY_COLUMNS_SQL)
    )
    groups = split.toPandas().groupby(["dept", "post_pd"])["split"]
    assert (groups.nunique() == 1).all()
    assert abs((groups.first() == "test").mean() - 0.2) < 1 / np.sqrt(groups.ngroups)
    assert split.exceptAll(jobs.train_test_split(spark, medium.path)).isEmpty()
    assert not split.exceptAll(
        jobs.train_test_split(spark, medium.path, Study(seed=1))
    ).isEmpty()


def test_cross_frame_uses_out_of_fold_target_encoding(spark, awkward, either_size):
    result = jobs.treat_cross_frame(spark, awkward.path)
    assert_same_rows(
        result.select(KEY_COLUMNS), awkward.table("training_table", KEY_COLUMNS_SQL)
    )
    rows = result.toPandas()
    assert (rows.groupby(["dept", "post_pd"])["fold"].nunique() == 1).all()
    assert set(rows["fold"]) == set(range(5))
    expected = out_of_fold_codes(rows["provider_type"], rows["target"], rows["fold"])
    assert_allclose(rows["logit_code"], expected, atol=1e-12)


def test_saved_treatment_handles_edge_case_levels_and_non_finite_values(
    spark, tmp_path
):
    schema = "x double, empty double, a string, b string, y int"
    train_rows = [(1.0, None, "_NA_", "${x}", 1), (3.0, None, None, "${x}", 0)]
    treatment = fit_treatment(
        literal_table(spark, train_rows, schema), ["x", "empty"], ["a", "b"], "y"
    )
    treatment.save(spark, str(tmp_path))
    loaded = Treatment.load(spark, str(tmp_path))
    assert loaded.variables == treatment.variables

    test_df = literal_table(
        spark, [(float("inf"), None, "unseen", "${x}", None)], schema
    )
    values = (
        loaded.encode(test_df).select(as_vector(loaded.variables)).first()["features"]
    )
    actual = {
        variable.name: value
        for variable, value in zip(loaded.variables, values)
        if value
    }
    assert actual == {
        "x": 2.0,
        "empty_is_bad": 1.0,
        "b_prevalence_code": 1.0,
        "b_lev_${x}": 1.0,
    }
