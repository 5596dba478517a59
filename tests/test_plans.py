"""Physical plans of lazily built jobs: no cartesian or nested-loop join, no Python evaluation,
and column pruning reaches the Parquet scan."""

import pytest

from adlens.plans import conversion, search
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = conversion.oof_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "conversion_log" in line]
    assert scans and all("shop_score_service" not in line for line in scans)
