"""Order amounts by creation date and hour, and the dashboard's headline figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.activity import fill_hours

AMOUNT = "decimal(26,2)"
DAU_NAME = "新增日活"
AMOUNT_NAME = "交易额"


def amount_total(orders: DataFrame, day: dt.date) -> DataFrame:
    """One row: ``day`` and the exact sum of its orders' amounts; null when none."""
    on_day = orders.where(F.col("create_date") == F.lit(day))
    return on_day.agg(F.sum("total_amount").cast(AMOUNT).alias("order_amount")).select(
        F.lit(day).alias("create_date"), "order_amount"
    )


def amount_hourly(orders: DataFrame, day: dt.date) -> DataFrame:
    """The day's order amount per creation hour; hours without orders absent."""
    on_day = orders.where(F.col("create_date") == F.lit(day))
    return on_day.groupBy("create_hour").agg(
        F.sum("total_amount").cast(AMOUNT).alias("order_amount")
    )


def amount_hour_compare(spark: SparkSession, orders: DataFrame, day: dt.date) -> DataFrame:
    """24 rows of hourly amounts for ``day`` and the day before, 0.00 where empty."""
    before = day - dt.timedelta(days=1)
    both = orders.where(F.col("create_date").isin(day, before))
    hourly = both.groupBy(F.col("create_hour").alias("hour")).agg(
        F.sum(F.when(F.col("create_date") == F.lit(day), F.col("total_amount"))).cast(AMOUNT).alias("today"),
        F.sum(F.when(F.col("create_date") == F.lit(before), F.col("total_amount"))).cast(AMOUNT).alias("yesterday"),
    )
    return fill_hours(spark, hourly, ["today", "yesterday"], F.lit(0).cast(AMOUNT))


def status_daily(orders: DataFrame) -> DataFrame:
    """Per creation date and order status: order count and exact amount.

    Orders keep the status they were inserted with (updates are not routed),
    so this shows the mix of new orders by status as created.
    """
    return orders.groupBy("create_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("order_amount"),
    )


def metric_summary(dau_total: DataFrame, amount_total_df: DataFrame) -> DataFrame:
    """Two rows, both always present: DAU and order amount of one date, as doubles.

    The amount is the exact decimal sum converted once; a day without orders
    shows 0.
    """
    dau = dau_total.select(
        F.lit("dau").alias("id"), F.lit(DAU_NAME).alias("name"), F.col("dau").cast("double").alias("value")
    )
    amount = amount_total_df.select(
        F.lit("order_amount").alias("id"),
        F.lit(AMOUNT_NAME).alias("name"),
        F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0)).alias("value"),
    )
    return dau.unionByName(amount)
