"""Physical-plan properties of every job: no row-at-a-time Python, no
cartesian products or nested-loop joins, and Arrow-batched Python only in
the jobs that need it (chi-square tail probabilities, model calls,
per-comment stream state)."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyho.__main__ import jobs
from tallyho.plans import admissions

PYTHON_ALLOWED = {"chi_square", "cell_significance", "crosstab_report", "banner_crosstabs",
                  "stream_coded_rows", "crosstab_multi_significance"}
ARROW_NODES = ("ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapGroupsInPandasWithState")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_shape(spark, small_dir, name):
    plan = _plan(jobs()[name](spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in ARROW_NODES), name


def test_feed_rows_are_dealt_out_before_they_are_counted(spark, small_dir):
    counted = admissions.count_copies(spark.read.parquet(f"{small_dir}/activity.parquet"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
