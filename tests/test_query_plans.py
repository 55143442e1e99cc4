"""Check data preparation query plans for JVM-only execution, pruned scans and minimal shuffles."""

from __future__ import annotations

import re

import pytest

from staffcast import jobs


@pytest.fixture
def plan_of(spark, small, capsys, monkeypatch):
    """Return a function that captures the query plans of a job's checkpoints and final result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain(job: str) -> str:
        getattr(jobs, job)(spark, small.path).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("clean_productivity", 0),
        ("registry_taxonomies", 0),
        ("enrich_providers", 3),
        ("forecast_labels", 1),
        ("department_rollup", 2),
        ("training_table", 2),
        ("engineer_features", 9),
        ("provider_trend_features", 2),
    ],
)
def test_plans_avoid_expensive_operators_and_extra_shuffles(plan_of, job, n_shuffles):
    plan = plan_of(job)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert count_shuffles(plan) == n_shuffles


def test_staffing_trend_prunes_columns_and_pushes_down_month_filter(plan_of):
    plan = plan_of("staffing_trend")
    assert (
        "ReadSchema: struct<post_pd:int,dept_name:string,provider_clinical_fte:double>"
        in plan
    )
    assert "GreaterThanOrEqual(post_pd,201701), LessThanOrEqual(post_pd,201910)" in plan


@pytest.mark.parametrize(
    "job", ["fill_provider_defaults", "treat_apply", "department_rollup"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small, either_size, capsys, job
):
    result = getattr(jobs, job)(spark, small.path)
    result.collect()
    result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_response_body_is_parsed_once(plan_of):
    assert plan_of("registry_taxonomies").count("from_json") == 1


def test_trend_windows_are_computed_once_for_export_and_result(plan_of):
    assert (
        len(re.findall(r"Arguments: .*RowFrame, -4,", plan_of("engineer_features")))
        == 1
    )
