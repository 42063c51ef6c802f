"""Physical plans: no Python UDFs, no Cartesian products or nested-loop joins,
and day queries push their receive-time bounds into the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import data_dir
from tidemart.plans import activity, alerts, changes, ingest, orders, sales

MODULES = [ingest, activity, changes, orders, sales, alerts]
QUERIES = [
    pytest.param(fn, id=f"{m.__name__.rsplit('.', 1)[-1]}.{name}")
    for m in MODULES
    for name, fn in vars(m).items()
    if inspect.isfunction(fn) and fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES)
def test_plan_stays_in_the_jvm(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_day_queries_prune_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(activity.dau_total(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(recv_time,2026-12-15" in pushed
    assert "LessThan(recv_time,2026-12-16" in pushed


def test_scans_read_only_needed_columns(spark):
    plan = _plan(activity.dau_total(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<recv_time:timestamp,line:string>" in plan
    plan = _plan(changes.user_snapshot(spark, data_dir("sf0.001")))
    assert "old:" not in plan.split("ReadSchema:")[1].split("\n")[0]
