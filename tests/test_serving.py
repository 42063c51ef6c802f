"""Dashboard queries over written serving tables equal the raw-table queries
and read only the date partitions they need."""

from __future__ import annotations

import collections
import os
import tempfile

from tests.conftest import data_dir
from tests.oracle import assert_same, normalise
from tidemart.plans import activity, changes, orders, serving, tables


def _rows(df):
    return collections.Counter(normalise([tuple(r) for r in df.collect()]))


def test_hourly_curves(spark, duck_views):
    folder = data_dir("sf0.001")
    curves = serving.hourly_curves(
        activity.dau_backfill(spark, folder), changes.order_cleanse(spark, folder))
    assert_same(curves, duck_views(folder), serving.HOURLY_CURVES_SQL)


def test_serving_queries(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="tidemart-serving-")
    dau_path, order_path = os.path.join(scratch, "dau"), os.path.join(scratch, "orders")
    tables.backfill_dau_table(spark, folder, dau_path)
    tables.write_order_table(spark, folder, order_path, os.path.join(scratch, "rejects"))
    dau, stored = spark.read.parquet(dau_path), spark.read.parquet(order_path)
    assert _rows(serving.dau_total(spark, dau)) == _rows(activity.dau_total(spark, folder))
    assert _rows(serving.dau_hour_compare(spark, dau)) == _rows(activity.dau_hour_compare(spark, folder))
    assert _rows(serving.order_amount_total(spark, stored)) == _rows(orders.order_amount_total(spark, folder))
    assert _rows(serving.order_amount_hour_compare(spark, stored)) == _rows(
        orders.order_amount_hour_compare(spark, folder))
    assert _rows(serving.metric_summary(spark, dau, stored)) == _rows(orders.metric_summary(spark, folder))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = serving.dau_total(spark, dau)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(log_date" in plan and "= 2026-12-15" in plan
