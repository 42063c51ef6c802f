"""Active devices of any span of days from daily bitmaps."""

from __future__ import annotations

import datetime as dt
import random

from tidemart.operators.devices import rolling_active
from tidemart.plans.devices import DeviceBitmaps

FIRST = dt.date(2024, 2, 1)


def _days(spark, pairs):
    return spark.createDataFrame([(mid, FIRST + dt.timedelta(days=day)) for mid, day in pairs],
                                 "mid string, log_date date")


def _rolling(bitmaps):
    return {((r.log_date - FIRST).days): (r.dau, r.wau, r.mau)
            for r in rolling_active(bitmaps.days()).collect()}


def _expected(pairs):
    def active(day, span):
        return len({mid for mid, d in pairs if day - span < d <= day})
    return {day: (active(day, 1), active(day, 7), active(day, 28)) for day in {d for _, d in pairs}}


def test_spans_equal_a_plain_count_whatever_order_days_are_loaded_in(spark, tmp_path):
    dice = random.Random(4)
    pairs = {(f"d{dice.randrange(300)}", dice.choice([0, 1, 5, 6, 7, 8, 20, 27, 28, 29, 60])) for _ in range(900)}
    bitmaps = DeviceBitmaps(spark, str(tmp_path / "bitmaps"))
    for part in ({5, 60}, {0, 1, 6, 7, 8}, {20, 27, 28, 29}):
        bitmaps.load(_days(spark, [p for p in pairs if p[1] in part]))
    assert _rolling(bitmaps) == _expected(pairs)
    numbers = [r.number for r in bitmaps.numbered().collect()]
    assert len(numbers) == len(set(numbers)) == len({mid for mid, _ in pairs})

    bitmaps.load(_days(spark, [p for p in pairs if p[1] == 7]))
    assert _rolling(bitmaps) == _expected(pairs)
    assert bitmaps.numbered().count() == len(numbers)


def test_a_day_loaded_again_with_other_devices_is_replaced(spark, tmp_path):
    bitmaps = DeviceBitmaps(spark, str(tmp_path / "bitmaps"))
    bitmaps.load(_days(spark, [("a", 0), ("A", 0), (" a", 0), ("b", 1)]))
    bitmaps.load(_days(spark, [("c", 1), ("a", 1)]))
    assert _rolling(bitmaps) == {0: (3, 3, 3), 1: (2, 4, 4)}


def test_no_days(spark, tmp_path):
    bitmaps = DeviceBitmaps(spark, str(tmp_path / "bitmaps"))
    bitmaps.load(_days(spark, []))
    assert _rolling(bitmaps) == {}
