"""Physical-plan properties: no Python UDFs, no nested-loop or cartesian joins on facts."""

import re

import pytest

from idweave.plans import jobs

FACT_JOBS = ["events_point_in_time", "events_latest_identity", "orders_point_in_time", "daily_active_users",
             "identity_timing_violations", "customer_value_metrics"]


@pytest.mark.parametrize("name", FACT_JOBS)
def test_plan_has_no_python_or_nested_loop(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_raw_scan_prunes_columns(spark, data_dir):
    df = jobs.raw_load_row_counts(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert read and not any(read)


def test_restatements_deal_out_raw_events_once(spark, data_dir):
    df = jobs.active_user_restatements(spark, str(data_dir / "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet .*raw_user_events", final)) == 1
