"""Orders checked against their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAID_AMOUNT = "decimal(26,2)"


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order that exists or that a payment names, with a finding.

    ``no_order``: paid for, but there is no such order; ``no_payment``: an order
    nobody paid for; ``equal`` or ``differs``: the payments' sum against the
    order's amount. Payments are summed per order before the join.
    """
    paid = payments.groupBy(F.col("order_id").alias("paid_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("paid_amount"))
    current = orders.select(
        F.col("id").alias("known_id"), "order_status", F.col("total_amount").alias("order_amount"))
    finding = (
        F.when(F.col("known_id").isNull(), "no_order")
        .when(F.col("paid_id").isNull(), "no_payment")
        .when(F.col("paid_amount") == F.col("order_amount"), "equal")
        .otherwise("differs")
    )
    return current.join(paid, F.col("known_id") == F.col("paid_id"), "full_outer").select(
        F.coalesce("known_id", "paid_id").alias("order_id"),
        "order_status",
        "order_amount",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", F.lit(0)).cast(PAID_AMOUNT).alias("paid_amount"),
        finding.alias("finding"),
    )
