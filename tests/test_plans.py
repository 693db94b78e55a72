"""Physical plans: filters and columns reach the scan, anti-joins stay anti-joins, no Python UDFs."""

from __future__ import annotations

import pytest

from tablewarden.jobs import JOBS

from .conftest import data_dir

# Jobs that run work while the DataFrame is built (streams, model fitting) are left out here.
EAGER = {"acceptance_model", "stream_status_by_hour", "stream_apply_decisions", "stream_replies_to_actions", "publish_csv", "conform_quarantine", "recover_refused_files"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_waiting_filter_is_pushed_into_the_scan(spark):
    plan = _plan(JOBS["review_view"](spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,GENERATED)]" in plan


def test_status_counts_read_two_columns(spark):
    plan = _plan(JOBS["status_by_hour"](spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<status:string,timestamp:timestamp>" in plan


def test_latest_day_reaches_the_scan_as_a_time_range(spark):
    plan = _plan(JOBS["tables_latest_day"](spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan


def test_proposal_texts_are_not_shuffled_to_their_decisions(spark):
    plan = JOBS["comment_drift"](spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = [plan[i + 1] for i, line in enumerate(plan) if "Join LeftOuter" in line]
    assert joined and all("record_id#" in line and "sql#" not in line for line in joined)


def test_orphans_use_an_anti_join(spark):
    for name in ("orphan_orders", "orphan_payments", "orphan_decisions", "tables_never_governed"):
        plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
        assert "LeftAnti" in plan, name


@pytest.mark.parametrize("name", sorted(set(JOBS) - EAGER))
def test_no_python_udf_in_plan(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan, (name, marker)
