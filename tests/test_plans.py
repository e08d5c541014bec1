"""Plan shape: batch jobs stay on the JVM and keep busy keys out of single tasks."""

from __future__ import annotations

import pytest

from eventlens.operators import windows
from eventlens.plans import items
from eventlens.plans.catalog import BATCH_JOBS
from eventlens.schemas import TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# The only fold that has to run in order per segment.
PYTHON_ALLOWED = {"login_fail_bursts"}
# An arrival-order watermark scans one row per block of 2**28 arrivals in one task.
SINGLE_TASK_ALLOWED = {"hot_items_late_rows", "hot_pages", "page_request_counts_sliding", "hot_pages_late_rows"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plan_shape(spark, data_root, name):
    plan = physical_plan(BATCH_JOBS[name](spark, str(data_root / "sf0.001")))
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan
    if name not in SINGLE_TASK_ALLOWED:
        assert "SinglePartition" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = physical_plan(BATCH_JOBS["hot_items"](spark, str(data_root / "sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(behavior,pv)" in pushed
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint,seq:bigint>" in plan


@pytest.mark.parametrize("job", ["run_item_view_counts", "run_hot_items", "run_hot_items_sql", "run_hot_items_by_category",
                                 "run_hot_items_changelog", "run_hot_items_leaderboard"])
def test_longer_feeds_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch, capsys, job):
    monkeypatch.setattr(windows, "PANES_PER_TASK", 10)
    spark.createDataFrame([(1, i % 7, 1, "pv", 1_772_409_600 + 60 * i, i) for i in range(125)], TABLES["user_behavior"]).write.parquet(
        f"{scratch_dir}/user_behavior.parquet")
    getattr(items, job)(spark, scratch_dir).explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
