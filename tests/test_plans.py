"""Plan shape: lookups are broadcast, search filters reach the scan, no Python functions run."""

from __future__ import annotations

import os

from disputelens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recoding_broadcasts_the_lookup(spark, data_root):
    plan = _plan(jobs.load_conflicts(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_search_pushes_filters_to_the_scan(spark, data_root):
    from disputelens.operators.conflicts import conflict_search

    df = conflict_search(jobs.load_conflicts(spark, os.path.join(data_root, "sf0.001")), ["C01"], 1990, 2000)
    plan = _plan(df)
    assert "PushedFilters" in plan and "year" in plan.split("PushedFilters")[1][:400]


def test_no_python_functions_in_any_plan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ["conflict_involvement", "conflict_detail", "profile_quantiles", "trade_state_year_totals"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ally_responses_need_one_scan_and_no_shuffle_of_the_result(spark, data_root):
    plan = _plan(jobs.ally_support_in_conflicts(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet [disno") == 1
    assert "Exchange" not in plan[: plan.index("Join [target")]
