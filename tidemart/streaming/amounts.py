"""Hourly order amounts kept by signed changes.

When an order is inserted, paid, changed, cancelled or deleted, the job takes it
out of the figures it counted in and adds it to the ones it counts in now. It
reads only the orders that a micro-batch names, never all of them again.

Each micro-batch writes the versions it brought and the differences they make,
both under its own number. What it writes follows from earlier batches alone, so
a batch that runs again writes the same. The figures are the sums of all
differences.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import changes
from tidemart.operators.orders import AMOUNT
from tidemart.sinks import KeyedTable, path_exists, write_partitioned
from tidemart.sinks.tables import BATCH
from tidemart.streaming.jobs import _start, reject_table

GROUP = ["create_date", "create_hour", "order_status"]
COUNTED = [*GROUP, "total_amount", "deleted"]
#: The greatest counts: an insert never replaces an update or a deletion.
ORDER = ["changed", "commit_time", *changes.VERSION]
VERSION_TYPES = {
    "id": "string", "create_date": "date", "create_hour": "string", "order_status": "string",
    "total_amount": changes.MONEY, "deleted": "boolean", "changed": "boolean",
    "commit_time": "timestamp", "change_seq": "bigint", "pos": "int",
}
CHANGE_SCHEMA = (
    f"create_date DATE, create_hour STRING, order_status STRING, orders BIGINT, order_amount {AMOUNT}")


def decoded_versions(change_log: DataFrame) -> DataFrame:
    """Versions of orders with what the figures need of them. Only rejects keep their message."""
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return changes.order_versions(change_log).select(
        "id", "create_time", "order_status", "total_amount", "op", "commit_time", *changes.VERSION, "reason", value)


def counted_versions(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest version of each order, and the versions that cannot be decoded."""
    versions = checked.where("reason IS NULL").select(
        "id", F.try_to_date(F.substring("create_time", 1, 10)).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"), "order_status",
        F.col("total_amount").try_cast(changes.MONEY).alias("total_amount"),
        (F.col("op") == F.lit("DELETE")).alias("deleted"), (F.col("op") != F.lit("INSERT")).alias("changed"),
        "commit_time", *changes.VERSION)
    return _latest(versions), changes.order_version_rejects(checked)


def _latest(versions: DataFrame) -> DataFrame:
    rest = F.struct(*[name for name in VERSION_TYPES if name != "id"])
    return versions.groupBy("id").agg(F.max_by(rest, F.struct(*ORDER)).alias("v")).select("id", "v.*")


def differences(now: DataFrame, before: DataFrame) -> DataFrame:
    """What versions ``now`` change in the figures, given the ones ``before`` of the same orders."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", F.struct(*ORDER).alias(f"{name}_order"), F.struct(*COUNTED).alias(name))

    def signed(version: Column, sign: int) -> Column:
        return F.struct(*[version[name].alias(name) for name in COUNTED], F.lit(sign).alias("sign"))

    replaced = side(now, "new").join(side(before, "old"), "id", "left").where(
        F.col("old_order").isNull() | (F.col("new_order") > F.col("old_order")))
    steps = replaced.select(F.inline(F.array(signed(F.col("old"), -1), signed(F.col("new"), 1))))
    return steps.where("NOT deleted").groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("orders"),
        F.sum(F.col("total_amount") * F.col("sign")).cast(AMOUNT).alias("order_amount"))


@dataclass
class OrderAmountJob:
    """Keep order counts and amounts by creation hour and status from the change stream."""

    root: str

    @property
    def versions_def(self) -> KeyedTable:
        return KeyedTable(path=os.path.join(self.root, "versions"), key=["id"], order=ORDER,
                          columns=list(VERSION_TYPES), types=VERSION_TYPES)

    @property
    def differences_path(self) -> str:
        return os.path.join(self.root, "differences")

    def start(self, change_log: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        versions, rejects = self.versions_def, reject_table(os.path.join(self.root, "rejects"))

        def handle(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            checked = decoded_versions(batch).persist()
            now, refused = counted_versions(checked)
            now = now.persist()
            stored = versions.versions(spark).where(F.col(BATCH) < F.lit(batch_id))
            before = _latest(stored.join(now.select("id"), "id", "left_semi"))
            write_partitioned(
                differences(now, before).withColumn(BATCH, F.lit(batch_id)), self.differences_path, [BATCH])
            versions.write_batch(now, batch_id)
            rejects.write_batch(refused, batch_id)
            now.unpersist()
            checked.unpersist()

        return _start(change_log, "order_amounts", os.path.join(self.root, "_checkpoint"), handle, trigger=trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        """Orders and their exact amount by creation date, hour and status, as they are now."""
        stored = spark.createDataFrame([], CHANGE_SCHEMA)
        if path_exists(spark, self.differences_path):
            stored = spark.read.schema(CHANGE_SCHEMA).parquet(self.differences_path)
        return stored.groupBy(*GROUP).agg(
            F.sum("orders").alias("orders"), F.sum("order_amount").cast(AMOUNT).alias("order_amount"),
        ).where("orders > 0")
