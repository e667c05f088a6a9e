"""Plan checks: no Python in the hot path, pushed-down scans, no unpartitioned windows over facts."""

import os

import pytest

from fundlens import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["merge_nav_sources", "clean_transactions", "fund_scorecard", "var_cvar",
                                  "investment_continuity", "cohort_summary", "monthly_nav_trend"])
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_nav_scan_prunes_and_pushes_filters(spark, data_root):
    df = jobs.clean_nav_history(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,nav_history.csv)" in text


def test_investor_windows_are_partitioned(spark, data_root):
    df = jobs.investment_continuity(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in text and "windowspecdefinition(investor_id" in text
