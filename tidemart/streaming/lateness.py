"""Rows that the stateful stream jobs drop because they arrive too late.

Spark counts dropped rows after it has combined the rows of a key, so ten late
start-ups of one device can show as one. This report reads the same input in
the same micro-batches as the jobs. It takes the rows that reach a job's state,
one by one, and compares each with the watermark that its batch drops by. Jobs
that read the same table share one pass, which decodes each message once.

A batch drops rows by the watermark of the batch before it. That one is the
latest event time of all batches before that, less the job's lateness; a job
that joins two sides takes the lesser of both. Each batch's line holds what the
next one needs, so a report goes on after a restart, and a batch that runs
again replaces its line.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions import json_object, parsed_once
from tidemart.operators import alerts, changes, ingest
from tidemart.sinks import path_exists, write_partitioned
from tidemart.sources import APP_LOGS, CHANGE_LOG
from tidemart.streaming.jobs import DEFAULT_CHANGE_LATENESS, DEFAULT_LOG_LATENESS, _start

LINE_SCHEMA = (
    "job STRING, batch_id BIGINT, rows BIGINT, late_rows BIGINT, watermark BIGINT, "
    "next_watermark BIGINT, latest MAP<STRING, BIGINT>"
)


class Entry(NamedTuple):
    """The sides of the rows that reach the state of one job, and its lateness."""

    sides: tuple[str, ...]
    lateness: str


class Readers(NamedTuple):
    """The stateful jobs that read one table. ``rows`` gives what reaches their
    states in a batch: the ``job``, its ``side``, the event ``time``, and when the
    last state that takes the row ``closes``."""

    rows: Callable[[DataFrame], DataFrame]
    jobs: dict[str, Entry]


def _timed(rows: DataFrame, time: str, job: str, side: str) -> DataFrame:
    return rows.select(F.lit(job).alias("job"), F.lit(side).alias("side"),
                       F.col(time).alias("time"), F.col(time).alias("closes"))


def _window_end(time: Column, seconds: int) -> Column:
    """The end of the window of this length that a time lies in."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)) + F.lit(seconds * 1_000_000))


def _log_rows(logs: DataFrame) -> DataFrame:
    """Every log for its collection, start-ups for active devices, and actions for alerts."""
    time, window = F.col("recv_time"), alerts.WINDOW_MS // 1000
    parsed = logs.select(time, json_object(F.col("line")).alias("obj")).select(
        time, parsed_once(F.col("obj")).alias("obj"))
    log_type, mid, evid = (F.try_variant_get("obj", f"$.{key}", "string") for key in ("type", "mid", "evid"))
    topic = ingest.route_topic(F.col("obj").isNotNull(), log_type)
    known = time.isNotNull() & mid.isNotNull()
    job = F.when((topic == F.lit(ingest.STARTUP_TOPIC)) & known, "dau").when(
        (topic == F.lit(ingest.EVENT_TOPIC)) & known & evid.isNotNull(), "alerts")
    # An action's last bucket ends a window after the one that the action lies in.
    closes = F.when(F.col("job") == F.lit("dau"), _window_end(time, 86_400)).otherwise(
        _window_end(time, window) + F.expr(f"INTERVAL {window} SECONDS"))

    def entry(job: Column, closes: Column) -> Column:
        return F.struct(job.alias("job"), F.lit("rows").alias("side"), time.alias("time"), closes.alias("closes"))

    return parsed.select(time, job.alias("job")).select(
        F.inline(F.array(entry(F.lit("log_collect"), time), entry(F.col("job"), closes))))


def _change_rows(change_log: DataFrame) -> DataFrame:
    """Every envelope for routing, and accepted orders and lines for the sale join."""
    orders = changes.check_orders(changes.route_changes(change_log, [changes.NEW_ORDER]))
    lines = changes.check_lines(changes.route_changes(change_log, [changes.ORDER_DETAIL]))
    return (
        _timed(change_log, "arrival_time", "change_route", "rows")
        .unionByName(_timed(orders.where("reason IS NULL"), "arrival_time", "sale_detail", "orders"))
        .unionByName(_timed(lines.where("reason IS NULL"), "arrival_time", "sale_detail", "lines"))
    )


#: The stateful jobs by the table they read.
ENTRIES = {
    APP_LOGS: Readers(_log_rows, {
        "log_collect": Entry(("rows",), DEFAULT_LOG_LATENESS),
        "dau": Entry(("rows",), DEFAULT_LOG_LATENESS),
        "alerts": Entry(("rows",), DEFAULT_LOG_LATENESS),
    }),
    CHANGE_LOG: Readers(_change_rows, {
        "change_route": Entry(("rows",), DEFAULT_CHANGE_LATENESS),
        "sale_detail": Entry(("orders", "lines"), DEFAULT_CHANGE_LATENESS),
    }),
}


def watermark(latest: dict, entry: Entry) -> int:
    """The watermark, in milliseconds, after batches with these latest event times."""
    if any(side not in latest for side in entry.sides):
        return 0
    return max(0, min(latest.values()) - pd.Timedelta(entry.lateness) // pd.Timedelta("1 ms"))


@dataclass
class LateRowsJob:
    """Count late rows of the jobs that read one table, per micro-batch.

    Start it with the same input and limits per trigger as the jobs.
    """

    root: str
    readers: Readers

    @property
    def lines_path(self) -> str:
        return os.path.join(self.root, "late_rows")

    def _before(self, spark: SparkSession, batch_id: int) -> dict:
        """Each job's line of the batch before."""
        path = f"{self.lines_path}/batch={batch_id - 1}"
        if not path_exists(spark, path):
            return {}
        return {line.job: line for line in spark.read.schema(LINE_SCHEMA).parquet(path).collect()}

    def start(self, table: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            before, lines = self._before(spark, batch_id), []
            dropping = {job: before[job].next_watermark if job in before else 0 for job in self.readers.jobs}
            late = reduce(or_, [
                (F.col("job") == F.lit(job)) & (F.col("closes") <= F.timestamp_millis(F.lit(at).cast("long")))
                for job, at in dropping.items()])
            found = self.readers.rows(batch).groupBy("job", "side").agg(
                F.count("*").alias("rows"), F.count_if(late).alias("late"),
                F.max(F.unix_millis("time")).alias("latest")).collect()
            for job, entry in self.readers.jobs.items():
                last, sides = before.get(job), [side for side in found if side.job == job]
                now = watermark(last.latest if last else {}, entry)
                latest = dict(last.latest) if last else {}
                for side in sides:
                    latest[side.side] = max(latest.get(side.side, side.latest), side.latest)
                lines.append((job, batch_id, sum(side.rows for side in sides), sum(side.late for side in sides),
                              dropping[job], max(now, dropping[job]), latest))
            report = spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1)
            write_partitioned(report.withColumn("batch", F.col("batch_id")), self.lines_path, ["batch"])

        return _start(table, "late_rows", os.path.join(self.root, "_checkpoint"), handle, trigger=trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        """``job``, ``batch_id``, its ``rows``, the ``late_rows`` among them, and the
        ``watermark`` they were late for."""
        if not path_exists(spark, self.lines_path):
            lines = spark.createDataFrame([], LINE_SCHEMA)
        else:
            lines = spark.read.schema(LINE_SCHEMA).parquet(self.lines_path)
        return lines.select("job", "batch_id", "rows", "late_rows", F.timestamp_millis("watermark").alias("watermark"))
