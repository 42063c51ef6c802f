"""Coupon-abuse queries: device window summaries, flagged windows, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import alerts, ingest
from tidemart.plans.ingest import EVENTS_SQL
from tidemart.sinks.scratch import Scratch
from tidemart.sources import APP_LOGS, read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    received = ingest.receive_logs(read_table(spark, data_dir, APP_LOGS))
    return alerts.usable_actions(ingest.event_rows(received))


def device_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's actions in every five-minute window sliding by five seconds."""
    return alerts.device_window_summary(_actions(spark, data_dir))


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device windows where three or more accounts claimed coupons without a click."""
    return alerts.coupon_alert_windows(_actions(spark, data_dir))


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one alert per device per minute, the latest window winning."""
    return alerts.latest_per_minute(coupon_alert_windows(spark, data_dir))


def coupon_alert_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and accounts with coupon alerts per day, for the abuse review list."""
    return alerts.alert_devices_daily(coupon_alerts(spark, data_dir))


def coupon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that coupon alerts tie together through shared devices."""
    return alerts.account_rings(coupon_alerts(spark, data_dir), Scratch(spark))


# Reference SQL (DuckDB): every action is placed in its 60 windows directly.
WINDOWS_SQL = EVENTS_SQL + """,
placed AS (
  SELECT e.*, (ts // 5000 - k) * 5000 AS start_ms
  FROM events e, range(60) r(k)
  WHERE mid IS NOT NULL AND evid IS NOT NULL
),
summary AS (
  SELECT mid, start_ms,
    coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
    coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
    list(evid ORDER BY ts, evid) AS events,
    bool_or(evid = 'clickItem') AS clicked
  FROM placed GROUP BY mid, start_ms
),
flagged AS (
  SELECT mid || '_' || CAST((start_ms + 300000) // 60000 AS VARCHAR) AS alert_id, mid,
         start_ms + 300000 AS ts, uids, item_ids, events
  FROM summary WHERE len(uids) >= 3 AND NOT clicked
)"""

DEVICE_WINDOW_SUMMARY_SQL = "WITH " + WINDOWS_SQL + """
SELECT mid, make_timestamptz(start_ms * 1000) AS window_start,
       make_timestamptz((start_ms + 300000) * 1000) AS window_end, uids, item_ids, events, clicked
FROM summary"""

COUPON_ALERT_WINDOWS_SQL = "WITH " + WINDOWS_SQL + "\nSELECT * FROM flagged"

ALERTS_SQL = WINDOWS_SQL + """,
alerts AS (
  SELECT alert_id, r.mid, r.ts, r.uids, r.item_ids, r.events
  FROM (SELECT alert_id, arg_max(flagged, ts) AS r FROM flagged GROUP BY alert_id)
)"""

COUPON_ALERTS_SQL = "WITH " + ALERTS_SQL + "\nSELECT * FROM alerts"

COUPON_ALERT_DEVICES_DAILY_SQL = "WITH " + ALERTS_SQL + """
SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS alert_date, mid, count(*) AS alerts,
       len(list_distinct(flatten(list(uids)))) AS accounts,
       list_sort(list_distinct(flatten(list(uids)))) AS uids
FROM alerts GROUP BY ALL"""

COUPON_RINGS_SQL = "WITH RECURSIVE " + ALERTS_SQL + """,
ties AS (SELECT DISTINCT mid, unnest(uids) AS uid FROM alerts),
links AS (SELECT DISTINCT a.uid AS a, b.uid AS b FROM ties a JOIN ties b USING (mid)),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
ring_of AS (SELECT a AS uid, min(b) AS ring FROM reached GROUP BY a)
SELECT r.uid, r.ring, n.accounts, n.devices
FROM ring_of r JOIN (
  SELECT ring, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
  FROM ring_of JOIN ties USING (uid) GROUP BY ring
) n USING (ring)"""
