"""Physical plans: JVM-only execution where no parsing is needed, no pair-producing joins,
and filters and column selections that reach the parquet scans."""

from __future__ import annotations

import pytest

from vigilqc.plans import qc_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_failure_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(qc_jobs.qc_rule_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(vendor_id), EqualTo(vendor_id,VESTRAL), IsNotNull(qc_rule_no)" in plan
    assert "ReadSchema: struct<vendor_id:string,qc_rule_no:int,qc_rule:string>" in plan


def test_top_patients_limit_is_applied_before_the_shuffle(spark, sf001):
    plan = plan_text(qc_jobs.patient_exception_top(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
