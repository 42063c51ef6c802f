"""Numbered devices and daily bitmaps of the active ones.

Each device has a number for life. A day's devices are the set bits of a few
bitmaps, each covering a range of numbers, so the distinct devices of any span
of days are the bits of the days' bitmaps put together: exact, and without
reading the logs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK_DAYS = 7
MONTH_DAYS = 28


def number_devices(devices: DataFrame, after: int) -> DataFrame:
    """Give each row of distinct devices a number above ``after``.

    Numbers run on within a partition and leave gaps between partitions. They
    depend on the order of the rows, so write the result before using it.
    """
    return devices.select("mid", (F.monotonically_increasing_id() + F.lit(after + 1)).alias("number"))


def day_bitmaps(device_days: DataFrame, numbered: DataFrame) -> DataFrame:
    """The bitmaps of each day's devices: ``log_date, bucket, devices``."""
    number = F.col("number")
    return device_days.join(numbered, "mid").groupBy(
        "log_date", F.bitmap_bucket_number(number).alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("devices"))


def rolling_active(bitmaps: DataFrame, week: int = WEEK_DAYS, month: int = MONTH_DAYS) -> DataFrame:
    """Distinct devices of each stored day, and of the ``week`` and ``month`` days ending on it.

    Every bitmap is sent to the stored days whose span holds it. Bitmaps of one
    range of numbers and one day are merged before and after the shuffle.
    """
    days = bitmaps.select(F.col("log_date").alias("day")).distinct()
    age = F.datediff("day", "log_date")
    spans = bitmaps.select(
        "*", F.explode(F.sequence(F.col("log_date"), F.date_add("log_date", month - 1))).alias("day")
    ).join(days, "day", "left_semi")

    def active(within: int):
        return F.bitmap_count(F.bitmap_or_agg(F.when(age < within, F.col("devices"))))

    merged = spans.groupBy("day", "bucket").agg(
        active(1).alias("dau"), active(week).alias("wau"), active(month).alias("mau"))
    return merged.groupBy(F.col("day").alias("log_date")).agg(
        *[F.sum(name).alias(name) for name in ("dau", "wau", "mau")])
