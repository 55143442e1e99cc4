"""Test that models recover a planted signal: hiring requests occur exactly in long-wait months."""

from __future__ import annotations

import pandas as pd
import pytest

from staffcast import jobs
from tests.planted_data import write_planted_tables
from tests.support import Dataset, auc

CAUSAL_MEASURE = "new_patient_appts_total_lag"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("long-waits")
    write_planted_tables(
        input_dir, lambda at_capacity, long_waits: long_waits, months_later=0
    )
    return Dataset(str(input_dir))


def test_causal_measure_dominates_feature_importance(spark, planted):
    ranked = jobs.request_drivers(spark, planted.path, n_estimators=3).toPandas()
    assert (
        ranked["importance"][
            ranked["base_feature"].str.startswith(CAUSAL_MEASURE)
        ].sum()
        > 0.95
    )


def test_inflow_features_are_predictive_and_capacity_features_are_not(spark, planted):
    scores = (
        jobs.capacity_versus_inflow(spark, planted.path)
        .toPandas()
        .set_index("feature_set")
    )
    assert scores["test_auc"]["capacity"] == pytest.approx(0.5, abs=0.1)
    assert scores["test_auc"][["inflow", "both"]].min() > 0.98
