"""Daily active devices (DAU) and the other activity figures.

The DAU table holds the first start-up of each device on each UTC day, keyed
on ``(mid, log_date)``: the start-up with the smallest ``ts``, ties broken by
the smallest ``recv_id``. Because that pick is a minimum, repeated deliveries
and landing order cannot change it, so these operators read start-ups with
copies still included and let partial (map-side) aggregation shrink each
device-day, a hot shared device included, before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemart.functions.time import MS_PER_HOUR
from tidemart.operators.ingest import STARTUP_COLUMNS, STARTUP_TOPIC
from tidemart.operators.running import with_running

DAU_KEY = ["mid", "log_date"]
DAU_COLUMNS = [
    "mid", "log_date", "recv_id", "uid", "appid", "area", "os", "ch", "vs", "type", "ts",
    "log_hour",
]


def first_seen(startups: DataFrame) -> DataFrame:
    """One row per ``(mid, log_date)``: the earliest start-up, then smallest recv_id.

    Rows with a null ``mid`` are left out; ``uid`` may be null.
    """
    rest = [c for c in STARTUP_COLUMNS if c not in DAU_KEY]
    pick = F.min_by(F.struct(*rest), F.struct("ts", "recv_id"))
    return (
        startups.where(F.col("mid").isNotNull())
        .groupBy(*DAU_KEY)
        .agg(pick.alias("first"))
        .select(*DAU_KEY, *[F.col(f"first.{c}").alias(c) for c in rest])
        .select(*DAU_COLUMNS)
    )


def new_device_days(startups: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """First-seen rows of a new batch for device-days ``existing_keys`` lacks.

    The batch is reduced to one row per device-day first, so the anti join
    only sees one row per key and reuses the aggregation's partitioning.
    """
    return first_seen(startups).join(existing_keys.select(*DAU_KEY), DAU_KEY, "left_anti")


def dau_total(startups: DataFrame, day: dt.date) -> DataFrame:
    """One row: ``day`` and its number of distinct non-null devices (0 when empty)."""
    on_day = startups.where((F.col("log_date") == F.lit(day)) & F.col("mid").isNotNull())
    return on_day.agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(day).alias("log_date"), F.col("dau")
    )


def first_seen_hours(startups: DataFrame) -> DataFrame:
    """``(mid, log_date, log_hour)`` of each device-day's first start-up.

    Only the hour of the earliest start-up is needed, so a plain ``min(ts)``
    replaces the full first-row pick.
    """
    firsts = (
        startups.where(F.col("mid").isNotNull())
        .groupBy(*DAU_KEY)
        .agg(F.min("ts").alias("first_ts"))
    )
    hour = F.lpad(
        F.floor(F.pmod(F.col("first_ts"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("string"),
        2,
        "0",
    )
    return firsts.select(*DAU_KEY, hour.alias("log_hour"))


def dau_hourly(startups: DataFrame, day: dt.date) -> DataFrame:
    """Devices of ``day`` counted by the hour each was first seen; empty hours absent."""
    hours = first_seen_hours(startups.where(F.col("log_date") == F.lit(day)))
    return hours.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 hours '00' to '23' as a one-column frame ``hour``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def fill_hours(spark: SparkSession, hourly: DataFrame, value_cols: list[str], zero) -> DataFrame:
    """Left-join a per-hour frame (at most 24 rows, so broadcast is safe) onto
    all 24 hours, filling missing values with ``zero``."""
    filled = hours_of_day(spark).join(F.broadcast(hourly), "hour", "left")
    return filled.select(
        "hour", *[F.coalesce(F.col(c), zero).alias(c) for c in value_cols]
    ).orderBy("hour")


def dau_hour_compare(spark: SparkSession, startups: DataFrame, day: dt.date) -> DataFrame:
    """24 rows of first-seen counts by hour for ``day`` and the day before.

    Both days come from one scan; conditional counts split them.
    """
    before = day - dt.timedelta(days=1)
    hours = first_seen_hours(startups.where(F.col("log_date").isin(day, before)))
    hourly = hours.groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(day)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(before)).alias("yesterday"),
    )
    return fill_hours(spark, hourly, ["today", "yesterday"], F.lit(0).cast("bigint"))


def dau_cumulative_hourly(spark: SparkSession, startups: DataFrame, day: dt.date) -> DataFrame:
    """Running count of ``day``'s devices by the end of each hour, 24 rows."""
    hourly = dau_hourly(startups, day).withColumnRenamed("log_hour", "hour")
    filled = fill_hours(spark, hourly, ["dau"], F.lit(0).cast("bigint"))
    # 24 rows only, so a window over all of them is a tiny single task.
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "hour", F.sum("dau").over(running).cast("bigint").alias("dau_cumulative")
    ).orderBy("hour")


def device_first_days(device_days: DataFrame) -> DataFrame:
    """Adds ``first_day``, each device's smallest ``log_date``, to distinct
    ``(mid, log_date)`` rows. A device has at most one row per day, so the
    window over one device stays small."""
    per_device = Window.partitionBy("mid")
    return device_days.withColumn("first_day", F.min("log_date").over(per_device))


def device_retention(startups: DataFrame) -> DataFrame:
    """How many devices of each first day are active on each later day.

    Every device of a cohort is active on its first day, which therefore has
    the greatest number.
    """
    device_days = startups.where(F.col("mid").isNotNull()).select(*DAU_KEY).distinct()
    active = (
        device_first_days(device_days)
        .groupBy(F.col("first_day").alias("cohort"),
                 F.datediff("log_date", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    devices = F.max("active").over(Window.partitionBy("cohort"))
    return active.withColumn("devices", devices).select(
        "cohort", "days_after", "devices", "active", (F.col("active") / F.col("devices")).alias("retention")
    )


def device_sessions(received: DataFrame) -> DataFrame:
    """Sessions of each device: a start-up and all actions up to the next one.

    ``received`` is ``receive_logs`` output. ``session_no`` counts the
    device's start-ups; actions before the first one are session 0. Logs
    without a device, and actions without an id, belong to no session.
    """
    opens = F.col("topic") == F.lit(STARTUP_TOPIC)
    usable = F.col("topic").isNotNull() & F.col("fields.mid").isNotNull() & (
        opens | F.col("fields.evid").isNotNull())
    logs = received.where(usable).select(
        "recv_id", F.col("fields.mid").alias("mid"), "ts", opens.cast("bigint").alias("opens"),
        F.when(~opens, F.col("fields.pgid")).alias("pgid"),
        F.floor(F.col("ts") / F.lit(MS_PER_HOUR)).alias("hour"),
    ).dropDuplicates(["recv_id"])
    numbered = with_running(
        logs, ["mid"], "hour", [F.col("ts"), F.col("recv_id")], {"session_no": F.col("opens")})
    return numbered.groupBy("mid", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count_if(F.col("opens") == 0).alias("actions"), F.count_distinct("pgid").alias("pages"),
    )


def new_devices_daily(startups: DataFrame) -> DataFrame:
    """Per day: devices whose first start-up ever falls on it, and that day's DAU."""
    device_days = (
        startups.where(F.col("mid").isNotNull()).select(*DAU_KEY).distinct()
    )
    return (
        device_first_days(device_days)
        .groupBy("log_date")
        .agg(
            F.count_if(F.col("log_date") == F.col("first_day")).alias("new_devices"),
            F.count(F.lit(1)).alias("dau"),
        )
    )


def startup_count_daily(startups: DataFrame) -> DataFrame:
    """Per day: start-up receipts (distinct recv_id, null mid included) and
    distinct non-null devices."""
    return startups.groupBy("log_date").agg(
        F.count_distinct("recv_id").alias("startups"),
        F.count_distinct("mid").alias("devices"),
    )


def active_devices_hourly(routed: DataFrame) -> DataFrame:
    """Distinct devices active in each UTC hour of each day, start-ups and
    actions together. ``routed`` holds ``mid, log_date, log_hour`` of both."""
    return (
        routed.where(F.col("mid").isNotNull())
        .groupBy("log_date", "log_hour")
        .agg(F.count_distinct("mid").alias("active_devices"))
    )


def dau_by_channel_daily(dau_rows: DataFrame) -> DataFrame:
    """Daily active devices per day, channel and app version, from the DAU
    table's rows (each device's first start-up of the day). Summed over
    channels and versions a day gives its DAU."""
    return dau_rows.groupBy("log_date", "ch", "vs").agg(F.count(F.lit(1)).alias("dau"))


def _change(today, yesterday):
    return F.when(yesterday != 0, (today - yesterday) / yesterday)


def metric_tiles(
    startups: DataFrame, recent: DataFrame, routed: DataFrame, day: dt.date, hour: str
) -> DataFrame:
    """The dashboard's extra tiles for ``day`` up to ``hour``, with the day before.

    ``startups`` must cover every day up to ``day`` (first days need the whole
    history), ``recent`` those of ``day`` and the day before; ``routed`` holds ``mid, log_date, log_hour`` of start-ups and
    actions. Returns ``metric, today, yesterday, change``.
    """
    before = day - dt.timedelta(days=1)
    days = [day, before]
    firsts = first_seen_hours(startups)
    with_first = device_first_days(firsts).where(F.col("log_date").isin(*days))
    by_hour = F.col("log_hour") <= F.lit(hour)

    def per_day(cond, d):
        return F.count_if(cond & (F.col("log_date") == F.lit(d)))

    device_figures = with_first.agg(
        per_day(by_hour & (F.col("log_date") == F.col("first_day")), day).alias("nd_t"),
        per_day(by_hour & (F.col("log_date") == F.col("first_day")), before).alias("nd_y"),
        per_day(by_hour, day).alias("dc_t"),
        per_day(by_hour, before).alias("dc_y"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("new_devices").alias("metric"), F.col("nd_t").alias("today"),
                         F.col("nd_y").alias("yesterday")),
                F.struct(F.lit("dau_cumulative").alias("metric"), F.col("dc_t").alias("today"),
                         F.col("dc_y").alias("yesterday")),
            )
        ).alias("m")
    ).select("m.*")

    receipts = recent.where(F.col("log_date").isin(*days) & by_hour)
    startup_figures = receipts.agg(
        F.count_distinct(F.when(F.col("log_date") == F.lit(day), F.col("recv_id"))).alias("today"),
        F.count_distinct(F.when(F.col("log_date") == F.lit(before), F.col("recv_id"))).alias("yesterday"),
    ).select(F.lit("startups").alias("metric"), "today", "yesterday")

    active = routed.where(
        F.col("log_date").isin(*days) & (F.col("log_hour") == F.lit(hour)) & F.col("mid").isNotNull()
    )
    active_figures = active.agg(
        F.count_distinct(F.when(F.col("log_date") == F.lit(day), F.col("mid"))).alias("today"),
        F.count_distinct(F.when(F.col("log_date") == F.lit(before), F.col("mid"))).alias("yesterday"),
    ).select(F.lit("hourly_active").alias("metric"), "today", "yesterday")

    tiles = device_figures.unionByName(startup_figures).unionByName(active_figures)
    return tiles.select(
        "metric",
        F.col("today").cast("bigint").alias("today"),
        F.col("yesterday").cast("bigint").alias("yesterday"),
        _change(F.col("today").cast("double"), F.col("yesterday").cast("double")).alias("change"),
    )
