"""Coupon-abuse windows on made-up devices, each case checked against a
brute-force placement of every action in its 60 windows."""

from __future__ import annotations

import collections

from tests.builders import app_logs
from tidemart.operators import alerts, ingest

DAY = "2024-01-15"


def _device(mid, actions):
    rows = []
    for uid, clock, evid in actions:
        rows.append((f"{DAY} {clock}", {"type": "event", "mid": mid, "uid": uid, "evid": evid, "itemid": 1}))
    return rows


CASES = {
    "a": [("1", "10:00:01", "coupon"), ("2", "10:00:11", "coupon"), ("3", "10:00:21", "coupon")],
    "b": [("1", "10:00:01", "coupon"), ("1", "10:00:11", "coupon"), ("2", "10:00:21", "coupon")],
    "c": [("1", "10:00:01", "coupon"), ("2", "10:00:11", "coupon"), ("3", "10:00:21", "coupon"),
          ("9", "10:00:16", "clickItem")],
    "d": [("1", "10:00:01", "coupon"), ("2", "10:00:11", "coupon"), ("3", "10:00:21", "coupon"),
          ("9", "10:00:31", "clickItem")],
    "e": [("1", "10:00:01", "coupon"), ("2", "10:02:00", "coupon"), ("3", "10:05:01", "coupon")],
    "f": [("1", "10:00:01", "coupon"), ("2", "10:00:11", "coupon"), (None, "10:00:21", "coupon")],
}


def _actions(spark):
    rows = []
    for mid, acts in CASES.items():
        rows.extend(_device(mid, acts))
    logs = app_logs(spark, [(i, when, body) for i, (when, body) in enumerate(rows)])
    logs = logs.unionByName(logs)
    return alerts.usable_actions(ingest.event_rows(ingest.receive_logs(logs)))


def _brute_force(actions):
    windows = collections.defaultdict(list)
    for a in actions:
        pane = a.ts // 5000
        for k in range(60):
            windows[(a.mid, (pane - k) * 5000)].append(a)
    return windows


def test_window_summary_matches_brute_force(spark):
    actions = _actions(spark)
    distinct = {a.recv_id: a for a in actions.collect()}.values()
    expected = {}
    for (mid, start), acts in _brute_force(distinct).items():
        coupons = [a for a in acts if a.evid == "coupon"]
        expected[(mid, start)] = (
            sorted({a.uid for a in coupons if a.uid is not None}),
            [a.evid for a in sorted(acts, key=lambda a: (a.ts, a.evid))],
            any(a.evid == "clickItem" for a in acts),
        )
    got = {
        (r.mid, int(r.window_start.timestamp() * 1000)): (r.uids, r.events, r.clicked)
        for r in alerts.device_window_summary(actions).collect()
    }
    assert got == expected


def test_windows_that_hold_the_same_actions_are_summarised_once(spark):
    logs = app_logs(spark, [(i, when, body) for i, (when, body) in enumerate(
        _device("a", [("1", "10:00:01", "coupon"), ("2", "10:00:11", "coupon")]))])
    actions = alerts.usable_actions(ingest.event_rows(ingest.receive_logs(logs)))
    buckets = alerts.gather_buckets(alerts.panes(alerts.bucketed(actions)))
    runs = sorted((r.first_pane, r.last_pane, len(r.held)) for r in alerts.window_runs(buckets, 60).collect())
    pane = min(a.ts for a in actions.collect()) // 5000
    assert runs == [
        (pane - 59, pane - 58, 1), (pane - 57, pane - 1, 2), (pane, pane, 2), (pane + 1, pane + 2, 1)]


def test_flagged_windows_and_minutes(spark):
    actions = _actions(spark)
    flagged = alerts.coupon_alert_windows(actions).collect()
    per_device = collections.Counter(r.mid for r in flagged)
    assert per_device == {"a": 56, "d": 2}
    ends = sorted(r.ts for r in flagged if r.mid == "d")
    assert [e % 86_400_000 for e in ends] == [36_025_000, 36_030_000]
    latest = alerts.latest_per_minute(alerts.flag_windows(alerts.device_window_summary(actions))).collect()
    assert collections.Counter(r.mid for r in latest) == {"a": 6, "d": 1}
    for r in latest:
        assert r.alert_id == f"{r.mid}_{r.ts // 60000}"
