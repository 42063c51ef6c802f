"""Batch jobs that write the serving tables.

Each job computes a query and writes it as a table partitioned by its date
column, replacing only the date partitions it writes (dynamic overwrite), so
a re-run or a backfill of some days leaves the other days alone. Rejected
input rows go to a quarantine table beside the output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemart.operators import changes, sales
from tidemart.plans import activity
from tidemart.plans.changes import routed
from tidemart.sinks import write_partitioned


def backfill_dau_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """Rebuild the daily-active-device table, partitioned by log_date."""
    write_partitioned(activity.dau_backfill(spark, data_dir), out, ["log_date"])


def write_order_table(spark: SparkSession, data_dir: str, out: str, rejects_out: str) -> None:
    """Write the cleansed order table partitioned by create_date, and its rejects."""
    messages = routed(spark, data_dir, [changes.NEW_ORDER])
    write_partitioned(changes.order_cleanse(messages), out, ["create_date"])
    changes.order_rejects(messages).write.mode("overwrite").parquet(rejects_out)


def write_order_lines(spark: SparkSession, data_dir: str, out: str, rejects_out: str) -> None:
    """Write the decoded order lines, and quarantine the values that fail decoding."""
    messages = routed(spark, data_dir, [changes.ORDER_DETAIL])
    changes.order_line_decode(messages).write.mode("overwrite").parquet(out)
    changes.order_line_rejects(messages).write.mode("overwrite").parquet(rejects_out)


def write_sale_detail_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write sale detail partitioned by dt."""
    orders = changes.kept_orders(routed(spark, data_dir, [changes.NEW_ORDER]))
    lines = changes.order_line_decode(routed(spark, data_dir, [changes.ORDER_DETAIL]))
    write_partitioned(sales.sale_detail(orders, lines), out, ["dt"])
