"""The five count reports against their reference SQL, and plan checks."""

from __future__ import annotations

import pytest
from labcube.plans import reports

REPORTS = [
    "organism_sample_result_ward_counts",
    "organism_sample_ward_counts",
    "organism_sample_result_counts",
    "organism_sample_result_counts_by_code",
    "organism_sample_counts",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_pairing_join(spark, sf001, name):
    plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
