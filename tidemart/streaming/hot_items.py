"""The live list of the most clicked products."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import ingest, products
from tidemart.sinks import path_exists, write_partitioned
from tidemart.streaming.jobs import DEFAULT_LOG_LATENESS, _start

RANKED_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, itemid STRING, clicks BIGINT"


@dataclass
class HotItemsJob:
    """Rank the most clicked products of the last hour, every five minutes.

    Two window aggregations are chained: clicks are counted in panes of five
    minutes, and closed panes are summed into the twelve hours they lie in. A
    click therefore has one place in the state, not twelve. All products of an
    hour leave the state in the micro-batch that closes it, which ranks them for
    good; a replayed micro-batch replaces its own windows.
    """

    root: str
    n: int = products.HOT_ITEMS
    lateness: str = DEFAULT_LOG_LATENESS
    state_partitions: int | None = None

    @property
    def path(self) -> str:
        return os.path.join(self.root, "hot_items")

    def start(self, logs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        timed = logs.withWatermark("recv_time", self.lateness)
        actions = ingest.event_rows(ingest.receive_logs(products.possible_clicks(timed)), keep=["recv_time"])
        clicks = products.item_clicks(actions).dropDuplicatesWithinWatermark(["recv_id"])

        def handle(batch: DataFrame, batch_id: int) -> None:
            ranked = products.top_items(batch, self.n).withColumn("batch", F.lit(batch_id))
            write_partitioned(ranked, self.path, ["batch"])

        return _start(products.hourly_clicks(clicks), "hot_items", os.path.join(self.root, "_checkpoint"),
                      handle, trigger=trigger, state_partitions=self.state_partitions)

    def table(self, spark: SparkSession) -> DataFrame:
        """The ranked windows that have closed so far."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], RANKED_SCHEMA)
        return spark.read.schema(RANKED_SCHEMA).parquet(self.path).drop("batch")
