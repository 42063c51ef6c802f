"""Rolling active devices from stored daily bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import devices
from tidemart.plans.activity import DAU_SQL, dau_backfill
from tidemart.sinks import path_exists, write_partitioned
from tidemart.sinks.scratch import Scratch


class DeviceBitmaps:
    """Numbered devices, and one set of bitmaps per day, under a folder.

    One load runs at a time. Loading a day again replaces its bitmaps, and a
    device keeps the number it was given first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def numbered(self) -> DataFrame:
        """Every device seen so far with its number."""
        return self._read("devices", "mid STRING, number BIGINT")

    def days(self) -> DataFrame:
        """The stored bitmaps of all days."""
        return self._read("days", "bucket BIGINT, devices BINARY, log_date DATE")

    def load(self, device_days: DataFrame) -> None:
        """Store whole days, given as distinct ``mid, log_date`` rows of a written table."""
        known = self.numbered()
        new = device_days.select("mid").distinct().join(known, "mid", "left_anti")
        last = known.agg(F.max("number")).first()[0] or 0
        devices.number_devices(new, last).write.mode("append").parquet(f"{self.root}/devices")
        bitmaps = devices.day_bitmaps(device_days, self.numbered())
        write_partitioned(bitmaps, f"{self.root}/days", ["log_date"])


def active_devices_rolling(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct devices per day and over the last 7 and 28 days.

    Devices and bitmaps stay below ``out``, by default a folder of its own in
    the shared work folder.
    """
    scratch = Scratch(spark)
    bitmaps = DeviceBitmaps(spark, out or scratch.folder)
    bitmaps.load(scratch.save(dau_backfill(spark, data_dir).select("mid", "log_date")))
    return devices.rolling_active(bitmaps.days())


# Reference SQL (DuckDB).
ACTIVE_DEVICES_ROLLING_SQL = "WITH " + DAU_SQL + """
SELECT d.log_date, count(DISTINCT mid) FILTER (a.log_date = d.log_date) AS dau,
       count(DISTINCT mid) FILTER (a.log_date > d.log_date - 7) AS wau, count(DISTINCT mid) AS mau
FROM (SELECT DISTINCT log_date FROM dau) d
JOIN dau a ON a.log_date BETWEEN d.log_date - 27 AND d.log_date
GROUP BY d.log_date"""
