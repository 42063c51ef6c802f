"""Order-amount queries and the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import changes, orders
from tidemart.plans import activity as activity_plans
from tidemart.plans.activity import DEFAULT_DAY, DAU_SQL, _as_date
from tidemart.plans.changes import ORDER_CURRENT_SQL, ORDERS_SQL, routed


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.order_cleanse(routed(spark, data_dir, [changes.NEW_ORDER]))


def order_amount_total(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Exact order amount of one creation date; null when there are no orders."""
    return orders.amount_total(_orders(spark, data_dir), _as_date(day))


def order_amount_hourly(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One date's order amount per creation hour."""
    return orders.amount_hourly(_orders(spark, data_dir), _as_date(day))


def order_amount_hour_compare(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """24 hourly order amounts for a date and the day before."""
    return orders.amount_hour_compare(spark, _orders(spark, data_dir), _as_date(day))


def metric_summary(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The headline figures of one date: daily active devices and order amount."""
    day = _as_date(day)
    dau = activity_plans.dau_total(spark, data_dir, day)
    return orders.metric_summary(dau, orders.amount_total(_orders(spark, data_dir), day))


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact amount per creation date and order status."""
    return orders.status_daily(_orders(spark, data_dir))


# Reference SQL (DuckDB) for the default date.
ORDER_AMOUNT_TOTAL_SQL = "WITH " + ORDERS_SQL + """
SELECT DATE '2026-12-15' AS create_date,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS order_amount
FROM orders WHERE create_date = DATE '2026-12-15'"""

ORDER_AMOUNT_HOURLY_SQL = "WITH " + ORDERS_SQL + """
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(26,2)) AS order_amount
FROM orders WHERE create_date = DATE '2026-12-15' GROUP BY create_hour"""

ORDER_AMOUNT_HOUR_COMPARE_SQL = "WITH " + ORDERS_SQL + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hour,
  CAST(coalesce((SELECT sum(total_amount) FROM orders
                 WHERE create_date = DATE '2026-12-15' AND create_hour = hour), 0) AS DECIMAL(26,2)) AS today,
  CAST(coalesce((SELECT sum(total_amount) FROM orders
                 WHERE create_date = DATE '2026-12-14' AND create_hour = hour), 0) AS DECIMAL(26,2)) AS yesterday
FROM hours"""

METRIC_SUMMARY_SQL = "WITH " + DAU_SQL + "," + ORDERS_SQL + """
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2026-12-15') AS DOUBLE) AS value
UNION ALL
SELECT 'order_amount', '交易额',
       CAST(coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2026-12-15'), 0) AS DOUBLE)"""

ORDER_STATUS_DAILY_SQL = "WITH " + ORDERS_SQL + """
SELECT create_date, order_status, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS order_amount
FROM orders GROUP BY create_date, order_status"""

ORDER_AMOUNT_LIVE_SQL = "WITH current AS (" + ORDER_CURRENT_SQL + """)
SELECT create_date, create_hour, order_status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS order_amount
FROM current GROUP BY ALL"""
