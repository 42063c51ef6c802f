"""Laws that tie the queries together, checked on the dirty copy of the
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemart.operators import changes as change_ops
from tidemart.plans import activity, alerts, changes, ingest, orders, sales
from tidemart.sources import APP_LOGS, read_table

DAY = dt.date(2026, 12, 15)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_every_receipt_is_routed_or_rejected_once(spark, odd):
    receipts = {r.recv_id for r in read_table(spark, odd, APP_LOGS).select("recv_id").distinct().collect()}
    routed = [r.recv_id for r in ingest.log_collect(spark, odd).select("recv_id").collect()]
    rejected = [r.recv_id for r in ingest.log_rejects(spark, odd).select("recv_id").collect()]
    assert len(routed) == len(set(routed)) and len(rejected) == len(set(rejected))
    assert set(routed).isdisjoint(rejected)
    assert set(routed) | set(rejected) == receipts


def test_every_routed_order_and_line_is_accepted_or_rejected(spark, odd):
    route = changes.change_route(spark, odd)
    messages = changes.routed(spark, odd)

    def keys(df):
        return {(r.change_seq, r.pos) for r in df.select("change_seq", "pos").distinct().collect()}

    for topic, checks, rejects in [
        ("new_order", change_ops.check_orders, changes.order_rejects),
        ("order_detail", change_ops.check_lines, changes.order_line_rejects),
    ]:
        routed_keys = keys(route.where(F.col("topic") == topic))
        rejected = keys(rejects(spark, odd))
        accepted = keys(checks(messages).where(F.col("reason").isNull()))
        assert rejected.isdisjoint(accepted) and rejected | accepted == routed_keys
    accepted_ids = {r.id for r in change_ops.check_orders(messages).where(F.col("reason").isNull()).collect()}
    assert {r.id for r in changes.order_cleanse(spark, odd).collect()} == accepted_ids


def test_hourly_figures_sum_to_the_totals(spark, odd):
    total = activity.dau_total(spark, odd, DAY).collect()[0].dau
    assert sum(r.dau for r in activity.dau_hourly(spark, odd, DAY).collect()) == total
    compare = activity.dau_hour_compare(spark, odd, DAY).collect()
    assert sum(r.today for r in compare) == total
    assert sum(r.yesterday for r in compare) == activity.dau_total(spark, odd, DAY - dt.timedelta(days=1)).collect()[0].dau
    cumulative = [r.dau_cumulative for r in activity.dau_cumulative_hourly(spark, odd, DAY).collect()]
    assert cumulative == sorted(cumulative) and cumulative[-1] == total
    amount = orders.order_amount_total(spark, odd, DAY).collect()[0].order_amount
    assert sum(r.today for r in orders.order_amount_hour_compare(spark, odd, DAY).collect()) == amount
    assert sum(r.order_amount for r in orders.order_amount_hourly(spark, odd, DAY).collect()) == amount


def test_device_counts_agree(spark, odd):
    dau = {(r.log_date, r.log_hour): r.dau for r in
           activity.dau_hourly(spark, odd, DAY).select(F.lit(DAY).alias("log_date"), "log_hour", "dau").collect()}
    active = {(r.log_date, r.log_hour): r.active_devices for r in activity.active_devices_hourly(spark, odd).collect()}
    assert all(active[key] >= n for key, n in dau.items())
    daily = activity.new_devices_daily(spark, odd).collect()
    assert all(r.new_devices <= r.dau for r in daily)
    devices = activity.dau_backfill(spark, odd).select("mid").distinct().count()
    assert sum(r.new_devices for r in daily) == devices
    per_day = {r.log_date: r.dau for r in daily}
    for r in activity.startup_count_daily(spark, odd).collect():
        assert r.devices == per_day.get(r.log_date, 0) and r.startups >= r.devices


def test_each_alert_minute_once(spark, odd):
    windows = alerts.coupon_alert_windows(spark, odd)
    kept = alerts.coupon_alerts(spark, odd)
    ids = [r.alert_id for r in kept.select("alert_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.alert_id for r in windows.select("alert_id").distinct().collect()}


def test_search_shares_sum_to_one(spark, odd):
    total = sales.sale_search_count(spark, odd).collect()[0].total
    ages = sales.sale_age_shares(spark, odd).collect()
    genders = sales.sale_gender_shares(spark, odd).collect()
    assert sum(r.n for r in ages) == sum(r.n for r in genders) == total
    if total:
        assert abs(sum(r.share for r in ages) - 1) < 1e-9
        assert abs(sum(r.share for r in genders) - 1) < 1e-9
