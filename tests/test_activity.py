"""Daily active devices on made-up start-ups."""

from __future__ import annotations

import datetime as dt

from tests.builders import app_logs
from tidemart.operators import activity, ingest


def _startups(spark, rows):
    return ingest.startup_rows(ingest.receive_logs(app_logs(spark, rows)))


def test_earliest_startup_wins_whatever_the_landing_order(spark):
    rows = [
        (1, "2024-01-15 10:10:00", {"type": "startup", "mid": "d", "uid": "a"}),
        (2, "2024-01-15 09:50:00", {"type": "startup", "mid": "d", "uid": "b"}),
        (3, "2024-01-15 23:00:00", {"type": "startup", "mid": "d", "uid": "c"}),
        (3, "2024-01-15 23:00:00", {"type": "startup", "mid": "d", "uid": "c"}),
    ]
    result = activity.first_seen(_startups(spark, rows)).collect()
    assert len(result) == 1
    assert (result[0].uid, result[0].log_hour, result[0].recv_id) == ("b", "09", 2)


def test_days_are_separate_and_null_devices_are_left_out(spark):
    rows = [
        (1, "2024-01-15 23:59:59", {"type": "startup", "mid": "d"}),
        (2, "2024-01-16 00:00:01", {"type": "startup", "mid": "d"}),
        (3, "2024-01-16 00:00:02", {"type": "startup", "mid": None}),
    ]
    result = activity.first_seen(_startups(spark, rows)).collect()
    assert sorted(str(r.log_date) for r in result) == ["2024-01-15", "2024-01-16"]


def test_ties_on_ts_break_on_recv_id(spark):
    rows = [
        (9, "2024-01-15 08:00:00", {"type": "startup", "mid": "d", "uid": "late-id"}),
        (4, "2024-01-15 08:00:00", {"type": "startup", "mid": "d", "uid": "early-id"}),
    ]
    assert activity.first_seen(_startups(spark, rows)).collect()[0].uid == "early-id"


def test_empty_day_gives_zeros(spark):
    startups = _startups(spark, [(1, "2024-01-15 08:00:00", {"type": "startup", "mid": "d"})])
    day = dt.date(2024, 3, 1)
    assert activity.dau_total(startups, day).collect()[0].dau == 0
    compare = activity.dau_hour_compare(spark, startups, day).collect()
    assert len(compare) == 24 and all(r.today == 0 and r.yesterday == 0 for r in compare)
    cumulative = activity.dau_cumulative_hourly(spark, startups, day).collect()
    assert [r.dau_cumulative for r in cumulative] == [0] * 24


def test_compare_uses_the_calendar_day_before(spark):
    rows = [
        (1, "2024-02-29 05:00:00", {"type": "startup", "mid": "d1"}),
        (2, "2024-03-01 07:00:00", {"type": "startup", "mid": "d1"}),
        (3, "2024-03-01 07:30:00", {"type": "startup", "mid": "d2"}),
    ]
    compare = {r.hour: r for r in activity.dau_hour_compare(spark, _startups(spark, rows), dt.date(2024, 3, 1)).collect()}
    assert compare["05"].yesterday == 1 and compare["07"].today == 2
    assert sum(r.today for r in compare.values()) == 2


def test_incremental_batch_only_emits_unseen_device_days(spark):
    old = _startups(spark, [(1, "2024-01-15 08:00:00", {"type": "startup", "mid": "d1"})])
    new = _startups(spark, [
        (2, "2024-01-15 07:00:00", {"type": "startup", "mid": "d1"}),
        (3, "2024-01-15 09:00:00", {"type": "startup", "mid": "d2"}),
        (4, "2024-01-16 09:00:00", {"type": "startup", "mid": "d1"}),
    ])
    keys = old.select("mid", "log_date").distinct()
    out = sorted((r.mid, str(r.log_date)) for r in activity.new_device_days(new, keys).collect())
    assert out == [("d1", "2024-01-16"), ("d2", "2024-01-15")]


def test_new_devices_never_exceed_dau(spark):
    rows = [
        (1, "2024-01-15 08:00:00", {"type": "startup", "mid": "d1"}),
        (2, "2024-01-16 08:00:00", {"type": "startup", "mid": "d1"}),
        (3, "2024-01-16 09:00:00", {"type": "startup", "mid": "d2"}),
    ]
    daily = {str(r.log_date): r for r in activity.new_devices_daily(_startups(spark, rows)).collect()}
    assert (daily["2024-01-15"].new_devices, daily["2024-01-15"].dau) == (1, 1)
    assert (daily["2024-01-16"].new_devices, daily["2024-01-16"].dau) == (1, 2)
