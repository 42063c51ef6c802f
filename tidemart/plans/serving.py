"""Dashboard queries over the serving tables.

The stream and batch jobs write the daily-active-device table (partitioned
by ``log_date``) and the order table (partitioned by ``create_date``). A
dashboard reads them by date: each query below filters on the partition
column, so only the one or two date folders it needs are read. The tables are
passed as DataFrames: ``spark.read.parquet`` of a table written in batch, or
``table`` of the stream job that keeps it. The DAU table
holds each device's first start-up of the day, so DAU figures are plain
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import orders
from tidemart.operators.activity import fill_hours
from tidemart.plans.activity import DAU_SQL, DEFAULT_DAY, HOURS_SQL, _as_date
from tidemart.plans.changes import ORDERS_SQL


def dau_total(spark: SparkSession, dau_table: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Daily active devices of one date; 0 when the date has none."""
    day = _as_date(day)
    rows = dau_table.where(F.col("log_date") == F.lit(day))
    return rows.agg(F.count(F.lit(1)).alias("dau")).select(F.lit(day).alias("log_date"), "dau")


def dau_hour_compare(spark: SparkSession, dau_table: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """24 hourly first-seen counts for a date and the day before."""
    day = _as_date(day)
    before = day - dt.timedelta(days=1)
    rows = dau_table.where(F.col("log_date").isin(day, before))
    hourly = rows.groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(day)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(before)).alias("yesterday"),
    )
    return fill_hours(spark, hourly, ["today", "yesterday"], F.lit(0).cast("bigint"))


def order_amount_total(spark: SparkSession, order_table: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Exact order amount of one creation date; null when there are no orders."""
    return orders.amount_total(order_table, _as_date(day))


def order_amount_hour_compare(spark: SparkSession, order_table: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """24 hourly order amounts for a date and the day before."""
    return orders.amount_hour_compare(spark, order_table, _as_date(day))


def metric_summary(
    spark: SparkSession, dau_table: DataFrame, order_table: DataFrame, day=DEFAULT_DAY
) -> DataFrame:
    """The two headline figures of one date from the serving tables."""
    day = _as_date(day)
    return orders.metric_summary(
        dau_total(spark, dau_table, day), order_amount_total(spark, order_table, day)
    )


def hourly_curves(dau_table: DataFrame, order_table: DataFrame) -> DataFrame:
    """Devices first seen and order amounts of every hour of every stored date,
    next to those of the same hour a day before."""
    money = "decimal(26,2)"
    figures = dau_table.groupBy(
        F.lit("dau").alias("id"), F.col("log_date").alias("date"), F.col("log_hour").alias("hour")
    ).agg(F.count(F.lit(1)).cast(money).alias("today")).unionByName(
        order_table.groupBy(
            F.lit("order_amount").alias("id"), F.col("create_date").alias("date"),
            F.col("create_hour").alias("hour"),
        ).agg(F.sum("total_amount").cast(money).alias("today")))
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    grid = figures.select("id", "date").distinct().withColumn("hour", F.explode(hours))
    before = figures.select("id", F.date_add("date", 1).alias("date"), "hour", F.col("today").alias("yesterday"))
    key = ["id", "date", "hour"]
    return grid.join(figures, key, "left").join(before, key, "left").select(*key, *[
        F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in ("today", "yesterday")])


# Reference SQL (DuckDB) over the raw tables.
HOURLY_CURVES_SQL = "WITH " + DAU_SQL + "," + ORDERS_SQL + "," + HOURS_SQL + """,
figures AS (
  SELECT 'dau' AS id, log_date AS date, r.log_hour AS hour, CAST(count(*) AS DECIMAL(26,2)) AS n
  FROM dau GROUP BY ALL
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DECIMAL(26,2))
  FROM orders GROUP BY ALL
)
SELECT g.id, g.date, h.hour, coalesce(t.n, 0) AS today, coalesce(y.n, 0) AS yesterday
FROM (SELECT DISTINCT id, date FROM figures) g CROSS JOIN hours h
LEFT JOIN figures t ON t.id = g.id AND t.date = g.date AND t.hour = h.hour
LEFT JOIN figures y ON y.id = g.id AND y.date = g.date - 1 AND y.hour = h.hour"""
