"""Plans of the native jobs: no Python evaluation, no unpartitioned window over raw rows."""

from __future__ import annotations

import os
import re

import pytest

from clickpulse import cli

#: Jobs whose purpose is a Python function (an accumulator-merging aggregate, a per-task map).
PYTHON_JOBS = {"udaf_average_temperature", "map_with_task_setup"}
PYTHON_NODES = ("Python", "InPandas")
NATIVE = sorted(set(cli.JOBS) - PYTHON_JOBS - {"resumable_sensor_counts"})


def _window_specs(plan: str) -> list[str]:
    return re.findall(r"windowspecdefinition\(([^,)]*)", plan)


@pytest.mark.parametrize("name", NATIVE)
def test_native_plan(spark, data_root, name):
    df = cli.JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan], plan
    for first in _window_specs(plan):
        unpartitioned = " ASC" in first or " DESC" in first
        assert not unpartitioned or first.startswith("__chunk"), f"unpartitioned window ordered by {first}"


@pytest.mark.parametrize("name", sorted(PYTHON_JOBS))
def test_python_jobs_use_arrow_batches(spark, data_root, name):
    df = cli.JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "InPandas" in plan or "ArrowAggregatePython" in plan or "ArrowEvalPython" in plan


@pytest.mark.parametrize("name", ["hot_items", "page_views", "hot_pages", "channel_counts"])
def test_lateness_neither_sorts_nor_shuffles_the_log(spark, data_root, name):
    plan = cli.JOBS[name](spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "__chunk" not in plan and "hashpartitioning(__stretch" not in plan.replace("__stretch#", "__stretch").split("BroadcastExchange")[0]
