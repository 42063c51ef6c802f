"""Daily-active-device queries and the dashboard's activity figures.

Queries about one day read only that day's receipts (and the day before where
compared): the receive-time bounds are pushed to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions import utc_hour_of_ms
from tidemart.operators import activity, ingest
from tidemart.plans.ingest import EVENTS_SQL, RECEIVED_SQL, STARTUPS_SQL
from tidemart.sources import APP_LOGS, read_table

DEFAULT_DAY = dt.date(2026, 12, 15)
DEFAULT_HOUR = "12"
DEFAULT_CUTOFF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def _received(spark, data_dir, start=None, end=None) -> DataFrame:
    logs = ingest.receive_window(read_table(spark, data_dir, APP_LOGS), start, end)
    return ingest.receive_logs(logs)


def _startups(spark, data_dir, start=None, end=None) -> DataFrame:
    return ingest.startup_rows(_received(spark, data_dir, start, end))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def dau_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily-active-device table rebuilt from all start-ups."""
    return activity.first_seen(_startups(spark, data_dir))


def dau_incremental(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Device-days first seen in the receipts from ``cutoff`` on, that the table
    built from earlier receipts lacks."""
    received = _received(spark, data_dir)
    before = ingest.startup_rows(received.where(F.col("recv_time") < F.lit(cutoff)))
    after = ingest.startup_rows(received.where(F.col("recv_time") >= F.lit(cutoff)))
    existing = before.where(F.col("mid").isNotNull()).select(*activity.DAU_KEY).distinct()
    return activity.new_device_days(after, existing)


def dau_total(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Daily active devices of one date."""
    day = _as_date(day)
    return activity.dau_total(_startups(spark, data_dir, day, day), day)


def dau_hourly(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One date's devices by the hour each was first seen."""
    day = _as_date(day)
    return activity.dau_hourly(_startups(spark, data_dir, day, day), day)


def dau_hour_compare(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """24 hourly first-seen counts for a date and the day before."""
    day = _as_date(day)
    startups = _startups(spark, data_dir, day - dt.timedelta(days=1), day)
    return activity.dau_hour_compare(spark, startups, day)


def dau_cumulative_hourly(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Running count of one day's devices by hour."""
    day = _as_date(day)
    return activity.dau_cumulative_hourly(spark, _startups(spark, data_dir, day, day), day)


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, devices seen for the first time ever, next to the day's DAU."""
    return activity.new_devices_daily(_startups(spark, data_dir))


def startup_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, start-up receipts and distinct devices."""
    return activity.startup_count_daily(_startups(spark, data_dir))


def active_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices active per UTC hour, start-ups and actions together."""
    return activity.active_devices_hourly(_routed_devices(_received(spark, data_dir)))


def _routed_devices(received: DataFrame) -> DataFrame:
    return received.where(F.col("topic").isNotNull()).select(
        F.col("fields.mid").alias("mid"),
        "log_date",
        utc_hour_of_ms(F.col("ts")).alias("log_hour"),
    )


def dau_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per channel and app version of the first start-up."""
    return activity.dau_by_channel_daily(activity.first_seen(_startups(spark, data_dir)))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new devices that come back on each later day."""
    return activity.device_retention(_startups(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's sessions, opened by its start-ups, with their actions and pages."""
    return activity.device_sessions(_received(spark, data_dir))


def metric_tiles(
    spark: SparkSession, data_dir: str, day=DEFAULT_DAY, hour: str = DEFAULT_HOUR
) -> DataFrame:
    """New devices, start-ups, cumulative DAU and hourly actives up to an hour,
    each against the day before."""
    day = _as_date(day)
    startups = _startups(spark, data_dir, None, day)
    recent = _received(spark, data_dir, day - dt.timedelta(days=1), day)
    return activity.metric_tiles(
        startups, ingest.startup_rows(recent), _routed_devices(recent), day, hour)


# Reference SQL (DuckDB) for the default parameters.
DAU_SQL = STARTUPS_SQL + """,
dau AS (
  SELECT mid, log_date, arg_min(startups, (ts, recv_id)) AS r
  FROM startups WHERE mid IS NOT NULL GROUP BY mid, log_date
)"""

DAU_BACKFILL_SQL = "WITH " + DAU_SQL + """
SELECT mid, log_date, r.recv_id, r.uid, r.appid, r.area, r.os, r.ch, r.vs, r.type, r.ts, r.log_hour
FROM dau"""

DAU_TOTAL_SQL = "WITH " + DAU_SQL + """
SELECT DATE '2026-12-15' AS log_date, CAST(count(*) AS BIGINT) AS dau
FROM dau WHERE log_date = DATE '2026-12-15'"""

DAU_HOURLY_SQL = "WITH " + DAU_SQL + """
SELECT r.log_hour AS log_hour, CAST(count(*) AS BIGINT) AS dau
FROM dau WHERE log_date = DATE '2026-12-15' GROUP BY 1"""

DEVICE_RETENTION_SQL = "WITH " + DAU_SQL + """,
cohorts AS (SELECT mid, min(log_date) AS cohort FROM dau GROUP BY mid)
SELECT cohort, CAST(log_date - cohort AS INTEGER) AS days_after, devices, count(*) AS active,
       count(*) / devices AS retention
FROM dau JOIN cohorts USING (mid)
JOIN (SELECT cohort, count(*) AS devices FROM cohorts GROUP BY cohort) USING (cohort)
GROUP BY cohort, days_after, devices"""

DEVICE_SESSIONS_SQL = "WITH " + STARTUPS_SQL + EVENTS_SQL.removeprefix(RECEIVED_SQL) + """,
logs AS (
  SELECT mid, ts, recv_id, 1 AS opens, NULL AS pgid FROM startups WHERE mid IS NOT NULL
  UNION ALL
  SELECT mid, ts, recv_id, 0, pgid FROM events WHERE mid IS NOT NULL AND evid IS NOT NULL
),
numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY mid ORDER BY ts, recv_id) AS BIGINT) AS session_no FROM logs
)
SELECT mid, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (WHERE opens = 0) AS actions, count(DISTINCT pgid) AS pages
FROM numbered GROUP BY mid, session_no"""

HOURS_SQL = """
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"""

DAU_HOUR_COMPARE_SQL = "WITH " + DAU_SQL + "," + HOURS_SQL + """
SELECT hour,
  CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2026-12-15' AND r.log_hour = hour) AS BIGINT) AS today,
  CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2026-12-14' AND r.log_hour = hour) AS BIGINT) AS yesterday
FROM hours ORDER BY hour"""

DAU_CUMULATIVE_HOURLY_SQL = "WITH " + DAU_SQL + "," + HOURS_SQL + """
SELECT hour,
  CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2026-12-15' AND r.log_hour <= hour) AS BIGINT)
    AS dau_cumulative
FROM hours ORDER BY hour"""

DAU_INCREMENTAL_SQL = "WITH " + STARTUPS_SQL + """,
stamped AS (
  SELECT s.*, a.recv_time FROM startups s
  JOIN (SELECT DISTINCT recv_id, recv_time FROM received) a USING (recv_id)
  WHERE s.mid IS NOT NULL
),
old_keys AS (
  SELECT DISTINCT mid, log_date FROM stamped WHERE recv_time < TIMESTAMPTZ '2026-12-15 00:00:00+00'
),
fresh AS (
  SELECT mid, log_date, arg_min(stamped, (ts, recv_id)) AS r FROM stamped
  WHERE recv_time >= TIMESTAMPTZ '2026-12-15 00:00:00+00' GROUP BY mid, log_date
)
SELECT mid, log_date, r.recv_id, r.uid, r.appid, r.area, r.os, r.ch, r.vs, r.type, r.ts, r.log_hour
FROM fresh ANTI JOIN old_keys USING (mid, log_date)"""

NEW_DEVICES_DAILY_SQL = "WITH " + DAU_SQL + """,
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid)
SELECT log_date, CAST(count(*) FILTER (WHERE log_date = first_day) AS BIGINT) AS new_devices,
       CAST(count(*) AS BIGINT) AS dau
FROM dau JOIN firsts USING (mid) GROUP BY log_date"""

STARTUP_COUNT_DAILY_SQL = "WITH " + STARTUPS_SQL + """
SELECT log_date, CAST(count(DISTINCT recv_id) AS BIGINT) AS startups,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM startups GROUP BY log_date"""

ACTIVE_DEVICES_HOURLY_SQL = "WITH " + RECEIVED_SQL + """
SELECT log_date, log_hour, CAST(count(DISTINCT json_extract_string(obj, '$.mid')) AS BIGINT) AS active_devices
FROM routed WHERE json_extract_string(obj, '$.mid') IS NOT NULL GROUP BY log_date, log_hour"""

METRIC_TILES_SQL = "WITH " + DAU_SQL + """,
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid),
d AS (SELECT dau.*, first_day FROM dau JOIN firsts USING (mid)),
figures AS (
  SELECT 'new_devices' AS metric,
    count(*) FILTER (WHERE log_date = DATE '2026-12-15' AND first_day = log_date AND r.log_hour <= '12') AS today,
    count(*) FILTER (WHERE log_date = DATE '2026-12-14' AND first_day = log_date AND r.log_hour <= '12') AS yesterday
  FROM d
  UNION ALL
  SELECT 'startups',
    count(DISTINCT recv_id) FILTER (WHERE log_date = DATE '2026-12-15' AND log_hour <= '12'),
    count(DISTINCT recv_id) FILTER (WHERE log_date = DATE '2026-12-14' AND log_hour <= '12')
  FROM startups
  UNION ALL
  SELECT 'dau_cumulative',
    count(*) FILTER (WHERE log_date = DATE '2026-12-15' AND r.log_hour <= '12'),
    count(*) FILTER (WHERE log_date = DATE '2026-12-14' AND r.log_hour <= '12')
  FROM dau
  UNION ALL
  SELECT 'hourly_active',
    count(DISTINCT json_extract_string(obj, '$.mid')) FILTER (WHERE log_date = DATE '2026-12-15' AND log_hour = '12'),
    count(DISTINCT json_extract_string(obj, '$.mid')) FILTER (WHERE log_date = DATE '2026-12-14' AND log_hour = '12')
  FROM routed
)
SELECT metric, CAST(today AS BIGINT) AS today, CAST(yesterday AS BIGINT) AS yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE (today - yesterday) / CAST(yesterday AS DOUBLE) END AS change
FROM figures"""

DAU_BY_CHANNEL_DAILY_SQL = "WITH " + DAU_SQL + """
SELECT log_date, r.ch AS ch, r.vs AS vs, CAST(count(*) AS BIGINT) AS dau
FROM dau GROUP BY log_date, r.ch, r.vs"""
