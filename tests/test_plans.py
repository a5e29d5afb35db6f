"""The flagship's physical plan: pruned scans, broadcast joins, no Python, no shuffle of incident rows."""

import oracle

from blotter.plans.downloads import cap_per_feed
from blotter.plans.incident_table import incident_table


def test_flagship_plan(spark):
    df = incident_table(spark, oracle.data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "incident_feed.parquet" in line][0]
    assert "location_description" not in scan and "beat" not in scan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("feed#" in line for line in exchanges)


def test_current_attempts_filter_the_scan(spark):
    plan = incident_table(spark, oracle.data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "run_id" in line]
    assert any("In(run_id" in line for line in pushed), plan


def test_the_row_cap_sorts_no_whole_download(spark):
    plan = cap_per_feed(spark, oracle.data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "SinglePartition" not in plan
    assert "police_beats" not in plan  # ranks follow from IDs and counts
