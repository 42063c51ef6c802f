"""Stream jobs equal their batch forms, survive restarts and ignore replays.

Input files are landed by the tests themselves, one micro-batch each, with a
start-up that lands after a later one, copies of receipts and envelopes, and
an order that arrives after its lines. All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import tempfile

import pytest

from tests.builders import app_logs, change_log, line, order, user
from tests.conftest import data_dir
from tests.oracle import normalise
from tidemart.operators import activity, alerts, changes, ingest, sales
from tidemart.plans import activity as activity_plans
from tidemart.plans import serving, tables
from tidemart.sources import stream_table
from tidemart.streaming import (
    AlertJob,
    ChangeRouteJob,
    DauJob,
    LogCollectJob,
    OrderJob,
    SaleDetailJob,
    UserSnapshotJob,
    late_rows,
    run_until_done,
)
from tidemart.streaming.jobs import order_table, user_table


def _same(a, b):
    cols = b.columns
    left = collections.Counter(normalise([tuple(r) for r in a.select(*cols).collect()]))
    right = collections.Counter(normalise([tuple(r) for r in b.collect()]))
    assert left == right


def _land(frames, folder):
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemart-stream-test-")


LOG_BATCHES = [
    [(1, "2024-01-15 10:10:00", {"type": "startup", "mid": "d1", "uid": "a"}),
     (2, "2024-01-15 10:11:00", {"type": "event", "mid": "k", "uid": "1", "evid": "coupon"}),
     (3, "2024-01-15 10:11:10", {"type": "event", "mid": "k", "uid": "2", "evid": "coupon"})],
    [(4, "2024-01-15 09:50:00", {"type": "startup", "mid": "d1", "uid": "b"}),
     (5, "2024-01-15 10:11:20", {"type": "event", "mid": "k", "uid": "3", "evid": "coupon"}),
     (5, "2024-01-15 10:11:20", {"type": "event", "mid": "k", "uid": "3", "evid": "coupon"}),
     (6, "2024-01-16 00:00:01", {"type": "startup", "mid": "d1", "uid": "c"}),
     (7, "2024-01-16 08:00:00", "not json")],
    [(8, "2024-01-16 09:00:00", {"type": "startup", "mid": "d2"}),
     (9, "2024-01-15 10:13:00", {"type": "event", "mid": "k", "uid": "4", "evid": "clickItem"})],
    # Made-up heartbeat far in the future, twice, to close every window.
    [(10, "2030-01-01 00:00:00", {"type": "event", "mid": "end", "evid": "heartbeat"})],
    [(11, "2030-01-02 00:00:00", {"type": "event", "mid": "end", "evid": "heartbeat"})],
]


def _logs_landing(spark, scratch, batches):
    folder = os.path.join(scratch, "logs")
    _land([app_logs(spark, b) for b in batches], folder)
    return folder


def _all_logs(spark, batches):
    return app_logs(spark, [row for b in batches for row in b])


def test_dau_stream_equals_batch_and_restarts(spark, scratch):
    folder = os.path.join(scratch, "logs")
    _land([app_logs(spark, b) for b in LOG_BATCHES[:2]], folder)
    job = DauJob(os.path.join(scratch, "dau"))
    job.save_progress(spark, run_until_done(job.start(stream_table(spark, folder, "app_logs", 1))))
    _land([app_logs(spark, b) for b in LOG_BATCHES[2:]], folder)
    job.save_progress(spark, run_until_done(job.start(stream_table(spark, folder, "app_logs", 1))))
    expected = activity.first_seen(ingest.startup_rows(ingest.receive_logs(_all_logs(spark, LOG_BATCHES))))
    _same(job.table(spark), expected)
    first = {(r.mid, str(r.log_date)): r.uid for r in job.table(spark).collect()}
    assert first[("d1", "2024-01-15")] == "b"
    # The dashboard counts each device-day once, however often it was stored.
    assert serving.dau_total(spark, job.table(spark), "2024-01-15").first().dau == 1
    counts = {r.batch_id: (r.before, r.after) for r in job.batch_counts(spark).collect()}
    assert counts[0] == (1, 1) and counts[1] == (2, 1)
    # Running again processes nothing and leaves the table unchanged.
    run_until_done(job.start(stream_table(spark, folder, "app_logs", 1)))
    _same(job.table(spark), expected)


def test_alert_stream_waits_for_closed_windows(spark, scratch):
    folder = _logs_landing(spark, scratch, LOG_BATCHES)
    job = AlertJob(os.path.join(scratch, "alerts"))
    progress = run_until_done(job.start(stream_table(spark, folder, "app_logs", 1)))
    logs = _all_logs(spark, LOG_BATCHES)
    actions = alerts.usable_actions(ingest.event_rows(ingest.receive_logs(logs)))
    expected = alerts.latest_per_minute(alerts.coupon_alert_windows(actions))
    _same(job.table(spark), expected)
    # The click at 10:13:00 suppresses every window holding it, even though it
    # landed after the coupons.
    assert all(r.ts <= 1705313580000 for r in job.table(spark).collect())
    assert job.table(spark).count() > 0
    assert all(r["late_rows"] == 0 for r in late_rows("alerts", progress))


CHANGE_BATCHES = [
    [(1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("l1", "o1")]),
     (2, "2024-01-15 09:00:01", "ROWDATA", "shopdb", "user_info", "INSERT", [user("u1", level="1")])],
    [(3, "2024-01-15 09:30:00", "ROWDATA", "shopdb", "order_info", "INSERT", [order("o1", user="u1")]),
     (4, "2024-01-15 09:30:00", "ROWDATA", "shopdb", "order_detail", "INSERT",
      [line("l2", "o1"), line("l3", "o2")]),
     (1, "2024-01-15 09:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("l1", "o1")])],
    [(5, "2024-01-15 09:40:00", "ROWDATA", "shopdb", "user_info", "UPDATE", [user("u1", level="2")]),
     (6, "2024-01-15 09:41:00", "ROWDATA", "shopdb", "order_info", "INSERT",
      [order("o2", user="u9"), order("bad", amount="x")]),
     (7, "2024-01-15 12:00:00", "ROWDATA", "shopdb", "order_detail", "INSERT", [line("l4", "o2")])],
]


def _changes_landing(spark, scratch):
    folder = os.path.join(scratch, "changes")
    _land([change_log(spark, b) for b in CHANGE_BATCHES], folder)
    return folder


def _all_changes(spark):
    return change_log(spark, [row for b in CHANGE_BATCHES for row in b])


def test_order_and_user_streams_equal_batch_and_ignore_replays(spark, scratch):
    folder = _changes_landing(spark, scratch)
    orders_job = OrderJob(os.path.join(scratch, "orders"))
    users_job = UserSnapshotJob(os.path.join(scratch, "users"), compact_every=2)
    run_until_done(orders_job.start(stream_table(spark, folder, "change_log", 1)))
    run_until_done(users_job.start(stream_table(spark, folder, "change_log", 1)))
    routed = changes.route_changes(_all_changes(spark))
    _same(orders_job.table(spark), changes.order_cleanse(routed))
    _same(orders_job.rejects(spark), changes.order_rejects(routed))
    _same(users_job.table(spark), changes.user_snapshot(routed))
    assert user_table(users_job.root).latest_snapshot(spark) == 1
    # A replayed batch is written again under its id and changes nothing.
    before = orders_job.table(spark).collect()
    table = order_table(orders_job.root)
    replay = changes.kept_orders(routed).select(*table.columns, *table.hidden)
    table.write_batch(replay, 1)
    table.write_batch(replay, 1)
    assert sorted(map(tuple, orders_job.table(spark).collect())) == sorted(map(tuple, before))


def test_sale_stream_joins_in_either_order_and_enriches(spark, scratch):
    folder = _changes_landing(spark, scratch)
    users_job = UserSnapshotJob(os.path.join(scratch, "users"))
    run_until_done(users_job.start(stream_table(spark, folder, "change_log", 1)))
    job = SaleDetailJob(os.path.join(scratch, "sales"), users_root=users_job.root)
    run_until_done(job.start(stream_table(spark, folder, "change_log", 1)))
    routed = changes.route_changes(_all_changes(spark))
    detail = sales.sale_detail(changes.kept_orders(routed), changes.order_line_decode(routed))
    _same(job.plain_table(spark), detail)
    _same(job.table(spark), sales.enrich(detail, changes.user_snapshot(routed)))
    rows = {r.order_detail_id: r for r in job.table(spark).collect()}
    assert sorted(rows) == ["l1", "l2", "l3"]
    assert rows["l1"].user_level == "2" and rows["l3"].user_level is None


def test_sale_stream_forgets_pairs_of_older_versions(spark, scratch):
    shop = ("ROWDATA", "shopdb")
    batches = [
        [(1, "2024-01-15 09:00:00", *shop, "order_info", "INSERT", [order("o1"), order("o2"), order("o3")]),
         (2, "2024-01-15 09:00:00", *shop, "order_detail", "INSERT",
          [line("l1", "o1"), line("l2", "o2"), line("l3", "o3")])],
        # Line 2 moves to order 3, and order 3 is sent again with another date.
        [(3, "2024-01-15 09:20:00", *shop, "order_detail", "INSERT", [line("l2", "o3")]),
         (4, "2024-01-15 09:30:00", *shop, "order_info", "INSERT",
          [order("o3", create_time="2024-01-16 01:00:00")])],
        # Order 1 is sent again too late for its line.
        [(5, "2024-01-15 13:00:00", *shop, "order_info", "INSERT", [order("o1")])],
    ]
    folder = os.path.join(scratch, "changes")
    _land([change_log(spark, b) for b in batches], folder)
    job = SaleDetailJob(os.path.join(scratch, "sales"), users_root=os.path.join(scratch, "users"))
    run_until_done(job.start(stream_table(spark, folder, "change_log", 1)))
    routed = changes.route_changes(change_log(spark, [row for b in batches for row in b]))
    _same(job.plain_table(spark), sales.sale_detail(
        changes.kept_orders(routed), changes.order_line_decode(routed)))
    found = {(r.order_detail_id, r.order_id, str(r.dt)) for r in job.table(spark).collect()}
    assert found == {("l2", "o3", "2024-01-16"), ("l3", "o3", "2024-01-16")}


def test_log_collect_stream_equals_batch(spark, scratch):
    folder = _logs_landing(spark, scratch, LOG_BATCHES[:3])
    job = LogCollectJob(os.path.join(scratch, "collect"))
    run_until_done(job.start(stream_table(spark, folder, "app_logs", 1)))
    logs = _all_logs(spark, LOG_BATCHES[:3])
    _same(job.messages(spark), ingest.log_collect(logs))
    archived = spark.read.text(job.archive_path)
    assert archived.count() == ingest.log_collect(logs).count()
    assert sorted(r.recv_id for r in spark.read.parquet(job.rejects_path).collect()) == [7]
    # A restart finds nothing new and leaves the outputs unchanged.
    run_until_done(job.start(stream_table(spark, folder, "app_logs", 1)))
    _same(job.messages(spark), ingest.log_collect(logs))


def test_change_route_stream_skips_envelopes_delivered_twice(spark, scratch):
    folder = _changes_landing(spark, scratch)
    job = ChangeRouteJob(os.path.join(scratch, "route"))
    run_until_done(job.start(stream_table(spark, folder, "change_log", 1)))
    _same(job.messages(spark), changes.change_route(_all_changes(spark)))


def test_batch_jobs_write_partitioned_tables(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "dau_table")
    tables.backfill_dau_table(spark, folder, out)
    assert any(name.startswith("log_date=") for name in os.listdir(out))
    _same(spark.read.parquet(out), activity_plans.dau_backfill(spark, folder))
    orders_out, rejects_out = os.path.join(scratch, "orders"), os.path.join(scratch, "rejects")
    tables.write_order_table(spark, folder, orders_out, rejects_out)
    assert any(name.startswith("create_date=") for name in os.listdir(orders_out))
    sale_out = os.path.join(scratch, "sale")
    tables.write_sale_detail_table(spark, folder, sale_out)
    assert any(name.startswith("dt=") for name in os.listdir(sale_out))


def test_compaction_keeps_the_view(spark, scratch):
    folder = _changes_landing(spark, scratch)
    job = OrderJob(os.path.join(scratch, "orders"))
    run_until_done(job.start(stream_table(spark, folder, "change_log", 1)))
    table = order_table(job.root)
    before = job.table(spark)
    expected = collections.Counter(normalise([tuple(r) for r in before.collect()]))
    # A snapshot that an interrupted attempt left half written is not read.
    os.makedirs(os.path.join(table.path, "_snapshots", "upto=1-interrupted"))
    table.compact(spark, 1)
    assert table.latest_snapshot(spark) == 1
    after = collections.Counter(normalise([tuple(r) for r in job.table(spark).collect()]))
    assert after == expected
    # Versions now come from the snapshot plus the batches after it.
    assert table.versions(spark).where("batch <= 1").count() == table.read(
        spark, table.versions(spark).where("batch <= 1")).count()


def test_every_progress_report_is_returned(spark, scratch):
    """Spark itself keeps only the last reports of a query."""
    folder = _logs_landing(spark, scratch, LOG_BATCHES)
    name = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        job = DauJob(os.path.join(scratch, "dau"))
        reports = run_until_done(job.start(stream_table(spark, folder, "app_logs", 1)))
    finally:
        spark.conf.set(name, before)
    assert {int(r["batchId"]) for r in reports} >= set(range(len(LOG_BATCHES)))
